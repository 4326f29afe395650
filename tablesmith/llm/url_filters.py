"""URL filters: rules indexed by their rarest literal token.

A URL can only match a rule if it holds every literal token of the rule, that is every run
of letters and digits with a separator on both sides.  So each rule is filed under the one
of its tokens that the fewest URLs hold.  The tokens of a URL then fetch its few candidate
rules, and only those are run as regular expressions.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.session import new_path

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
WHOLE_TOKEN = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """``rule`` and ``verdict`` of a short list of rules; long lists are read from a table."""
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _quoted(text: Column) -> Column:
    """A regular expression for exactly ``text``."""
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(_lower(address), F.lit("[a-z0-9]+"), F.lit(0)))


def _expressions(rules: DataFrame) -> DataFrame:
    """Every distinct rule with its regular expression and its literal tokens."""
    rule = F.col("rule")
    slash = F.instr(rule, "/")
    site = F.when(slash == 0, _lower(rule)).otherwise(F.concat(_lower(F.substring_index(rule, "/", 1)), F.substring(rule, slash, F.length(rule))))
    at_host = F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), _quoted(site), F.when(slash == 0, r"(?=/|\z)").otherwise(""))
    # A star at either end says nothing, and would make the search start over at every character.
    anywhere = F.replace(_quoted(F.trim(rule, F.lit("*"))), F.lit("*"), F.lit(r"\E.*\Q"))
    anywhere = F.concat(F.lit("(?si)"), F.replace(anywhere, F.lit("^"), F.lit(r"\E(?:[^a-z0-9]|^|\z)\Q")))
    is_site = ~rule.rlike(r"[*^]")
    literal = F.when(is_site, F.concat(F.lit("."), site, F.when(slash == 0, "/").otherwise(""))).otherwise(rule)
    return rules.where("rule is not null and verdict is not null").select("rule", "verdict").distinct().select(
        "rule",
        "verdict",
        is_site.alias("is_site"),
        F.when(is_site, at_host).otherwise(anywhere).alias("expression"),
        F.array_distinct(F.regexp_extract_all(_lower(literal), F.lit(WHOLE_TOKEN), F.lit(0))).alias("tokens"),
    )


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """The rules, each under the token of its own that the fewest ``address`` values hold.

    A rule without a whole token comes under the empty token, which every URL has.
    """
    by_token = _expressions(rules).select("*", F.explode_outer("tokens").alias("token")).drop("tokens")
    wanted = by_token.select("token").distinct()
    counts = addresses.select(F.explode(_tokens(F.col("address"))).alias("token")).join(wanted, "token").groupBy("token").count()
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), F.coalesce("token", F.lit("")).alias("token")))
    return by_token.join(counts, "token", "left").groupBy("rule", "verdict", "is_site", "expression").agg(rarest.alias("rarest")).select(
        F.col("rarest.token").alias("token"), "rule", "verdict", "is_site", "expression"
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Whether the rules allow or block every URL, and which rule decides.

    ``rules`` has a ``rule`` and its ``verdict``.  A rule is a site or a pattern:

    - ``example.org/en/`` is a site: it fits that host and its subdomains, where the path
      starts with the rule's path.  Case matters in the path only.
    - a rule with ``*`` or ``^`` in it is a pattern, found anywhere in host and path in any
      case: ``*`` stands for any characters, ``^`` for a separator (neither letter nor digit)
      or an end.

    Sites go before patterns; of several that fit, the longest decides, then the last in text
    order, then ``block``.  Where none fits, the verdict is ``default``.

    Returns one row per input row: the id, ``host`` (lower case), ``path``, ``rule`` (the site
    that decides, or null), ``pattern`` (the pattern that does, or null) and ``verdict``.  A
    URL that is null or has no ``://`` has an empty host and path.  Rows may repeat, ids may
    be null, and other columns of ``pages`` play no part.
    """
    spark = pages.sparkSession
    part = lambda i: F.coalesce(F.regexp_extract(url_column, URL_PARTS, i), F.lit(""))
    urls = pages.select(F.col(id_column).alias("_id"), _lower(part(1)).alias("host"), part(2).alias("path"))
    address = F.concat("host", "path")

    path = new_path(spark, "url_rules")
    index_rules(rules, urls.select(address.alias("address"))).write.parquet(path)
    # The table's true size lets Spark send a short list to every task and shuffle a long one.
    index = spark.read.parquet(path)

    # Rows that repeat are counted within their task, so no key gathers them all.
    row = ["_id", "host", "path", "_task"]
    urls = urls.withColumn("_task", F.spark_partition_id()).groupBy(*row).agg(F.count("*").cast("int").alias("_copies"))
    fetched = urls.withColumn("token", F.explode(F.array_append(_tokens(address), F.lit("")))).join(index, "token", "left")
    fits = F.coalesce(F.regexp_like(address, F.col("expression")), F.lit(False))
    # The empty token's row stays in any case, so that URLs without a rule are returned as well.
    matched = fetched.withColumn("_fits", fits).where("_fits or token = ''")
    rank = F.struct("is_site", F.length("rule").alias("length"), "rule", "verdict")
    judged = matched.groupBy(*row, "_copies").agg(F.max(F.when(F.col("_fits"), rank)).alias("best"))
    return judged.select("*", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(
        F.col("_id").alias(id_column),
        "host",
        "path",
        F.when(F.col("best.is_site"), F.col("best.rule")).alias("rule"),
        F.when(~F.col("best.is_site"), F.col("best.rule")).alias("pattern"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
