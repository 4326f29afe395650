"""Secrets in texts, confirmed by their structure.

Assignments, cloud access ids and long hexadecimal runs are matched by their form alone.
Private keys and signed tokens are confirmed before they are reported: base64 or hexadecimal
digits are decoded and must parse as a key, with every nested length in place, and a token's
header must be JSON that names its algorithm.  A key ends where its own length says, so it is
found in lines with indentation, quotes or escaped breaks, and with other text right behind it.

Most texts hold nothing, so each is first searched for fixed strings without which no
pattern can match; that search runs at the speed of memory.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.bytepair import strings

# In order of report where spans begin together.
KINDS = ("assign", "access", "hex", "key", "token")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ANY_HEX = re.compile(r"[0-9a-fA-F]{64,}")
# Where the base64 of a private key can begin.
KEY_START = re.compile(r"M[A-P]|b3BlbnNzaC1rZXkt")
DIGITS = re.compile(r"[A-Za-z0-9+/]+")
# Between the digits of a key: white space, quotes and comment signs, escaped breaks and slashes.
GAP = re.compile(r"""(?:\\+(?:[nrt]|u000[adAD]|(?=/))|\\*[\s"'>#])+""")
# Base64 over any number of lines.
BASE64 = re.compile(r"[A-Za-z0-9+/]{24,}(?:\r?\n[A-Za-z0-9+/]+)*={0,2}")
# A signed token's header, and the two parts behind it.
HEADER = re.compile(r"eyJ[A-Za-z0-9_-]*")
SIGNED = re.compile(r"\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
BASE64_DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
IS_BASE64 = bytes(b in BASE64_DIGITS for b in range(256))
IS_HEX = bytes(b in b"0123456789abcdef" for b in range(256))
SSH_MAGIC = b"openssh-key-v1\0"


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the items that fill ``data``; null where a length doesn't fit."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 128:
            width = size & 127
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: RSA, elliptic or wrapped (DER), or OpenSSH's own form."""
    if data.startswith(SSH_MAGIC):
        at = len(SSH_MAGIC)
        for _ in range(3):  # cipher, key derivation and its options, each behind its length
            if at + 4 > len(data):
                return False
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 <= len(data) and 1 <= int.from_bytes(data[at : at + 4], "big") <= 16
    if data[:1] != b"\x30":
        return False
    outer = der_items(data)
    items = der_items(outer[0][1]) if outer and len(outer) == 1 else None
    if not items or items[0] not in ((2, b"\0"), (2, b"\1")):
        return False
    tags = [tag for tag, _ in items[1:]]
    if tags[:2] == [0x30, 4]:  # algorithm, then the wrapped key
        algorithm = der_items(items[1][1])
        return bool(algorithm) and algorithm[0][0] == 6
    return tags[:1] == [4] or len(tags) >= 8 and set(tags[:8]) == {2}


def key_size(data: bytes) -> int:
    """How many bytes the private key takes that ``data`` would begin with, by its own lengths;
    0 where it can't be one.  The first 12 bytes are enough for all but OpenSSH's form."""
    if data.startswith(SSH_MAGIC):
        at, items = len(SSH_MAGIC), 3
        while items and at + 4 <= len(data):
            at, items = at + 4 + int.from_bytes(data[at : at + 4], "big"), items - 1
        # As many public keys as the number here says, then the private ones.
        items, at = int.from_bytes(data[at : at + 4], "big") + 1, at + 4
        while 0 < items <= 17 and at + 4 <= len(data):
            at, items = at + 4 + int.from_bytes(data[at : at + 4], "big"), items - 1
        return at if not items and at <= len(data) else 0
    if len(data) < 5 or data[0] != 0x30:
        return 0
    width = data[1] & 127 if data[1] & 128 else 0
    if width > 4 or data[2 + width : 5 + width] not in (b"\2\1\0", b"\2\1\1"):
        return 0
    return 2 + width + (int.from_bytes(data[2 : 2 + width], "big") if width else data[1])


def _digits(text: str, at: int, most: int) -> tuple[str, int]:
    """Up to ``most`` base64 digits from ``at`` on, over gaps, and where the last one ends."""
    parts, end = [], at
    while most and (run := DIGITS.match(text, at, at + most)):
        parts.append(run[0])
        end, most = run.end(), most - len(run[0])
        gap = GAP.match(text, end)
        at = gap.end() if gap else end
    return "".join(parts), end


def _decoded(run: str) -> bytes:
    run = re.sub(r"[\r\n=]", "", run)
    run = run[:-1] if len(run) % 4 == 1 else run
    return base64.b64decode(run + "=" * (-len(run) % 4))


def base64_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every private key in base64, with its padding."""
    at = 0
    while start := KEY_START.search(text, at):
        begin, at = start.start(), start.start() + 1
        openssh = start[0][0] == "b"
        size = key_size(_decoded(_digits(text, begin, len(text) if openssh else 16)[0]))
        if size:
            run, end = _digits(text, begin, -(-size * 4 // 3))
            data = _decoded(run)
            if len(data) < size or not is_private_key(data[:size]):
                continue
        elif openssh and (run := BASE64.match(text, begin)) and is_private_key(_decoded(run[0])):
            end = run.end()  # cut short: all lines that are there
        else:
            continue
        at = end + len(text[end : end + 2]) - len(text[end : end + 2].lstrip("="))
        yield begin, at


def hex_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every private key in hexadecimal digits."""
    for run in ANY_HEX.finditer(text):
        data = bytes.fromhex(run[0][: len(run[0]) & ~1])
        size = key_size(data)
        if is_private_key(data[: size or len(data)]):
            yield run.start(), run.start() + 2 * size if 0 < size < len(data) else run.end()


def names_algorithm(header: str) -> bool:
    """Whether the first part of a signed token is JSON with its algorithm."""
    try:
        head = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, binascii.Error, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str)


def signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Spans of tokens whose header names an algorithm.

    What follows a run of token characters decides for every header in it, so each run is
    read once, from its first possible header on.
    """
    at = text.find("eyJ")
    while at >= 0:
        end = HEADER.match(text, at).end()
        rest = SIGNED.match(text, end) if end > at + 3 else None
        if rest and names_algorithm(text[at:end]):
            yield at, rest.end()
        at = text.find("eyJ", rest.end() if rest else end)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters, end exclusive) of every secret, by start."""
    raw, found = text.encode(), []
    lower = raw.lower()
    if any(name in lower for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if b"AKIA" in raw:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    if b"\1" * 24 in raw.translate(IS_HEX):
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if b"\1" * 24 in raw.translate(IS_BASE64):
        found += [("key", *span) for find in (hex_keys, base64_keys) for span in find(text)]
    if b"eyJ" in raw:
        found += [("token", *span) for span in signed_tokens(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _secrets(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in strings(texts)], kind)


def without_secrets(text: str) -> str:
    """The text with ``[secret]`` in place of every secret; overlapping ones count as one."""
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if end > at:
            parts += [text[at:start], "[secret]"] if start >= at else []
            at = end
    return "".join(parts) + text[at:]


def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array((None if t is None else without_secrets(t) for t in strings(texts)), pa.string(), size=len(texts))


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The secrets of every whole text: the id and ``secrets``, an array of (kind, start, end).

    One row per input row, null and repeated ids too.  A null or empty text and one without
    secrets have an empty array.  Other columns of ``docs`` play no part.
    """
    secrets = F.arrow_udf(_secrets, "array<struct<kind: string, start: int, end: int>>")
    found = secrets.asNondeterministic()(F.coalesce(F.col(text_column), F.lit("")))
    return docs.select(F.col(id_column), found.alias("secrets"))


def redact(text: Column) -> Column:
    """The text with every secret replaced by ``[secret]``; null stays null."""
    return F.arrow_udf(_redacted, "string")(text)


def spans_text(secrets: Column) -> Column:
    """An array of secrets as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
