"""Shared plumbing for the library's ``pyspark.ml`` stages.

Fitted state (vocabularies, bounds, group statistics) is small by construction and kept as
a JSON parameter, so every stage saves and loads with ``DefaultParamsWritable`` and works
inside a ``Pipeline``.  Applying a stage is a single ``select`` of built-in expressions,
with literal maps for lookups, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest vocabulary or number of groups a stage keeps; a larger one is an error, since
# it would no longer be a lookup table but data.
MAX_LEVELS = 100_000


class StageParams(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Params holder with JSON state and plain keyword construction."""

    state = Param(Params._dummy(), "state", "fitted state as JSON", typeConverter=TypeConverters.toString)
    options = Param(Params._dummy(), "options", "settings as JSON", typeConverter=TypeConverters.toString)

    def __init__(self, **options: Any) -> None:
        super().__init__()
        self._setDefault(state="{}", options="{}")
        self._set(options=json.dumps(options))

    def opt(self, name: str, default: Any = None) -> Any:
        return json.loads(self.getOrDefault(self.options)).get(name, default)

    def get_state(self) -> dict:
        return json.loads(self.getOrDefault(self.state))

    def set_state(self, state: dict) -> "StageParams":
        self._set(state=json.dumps(state))
        return self

    def copy_options_to(self, other: "StageParams") -> "StageParams":
        other._set(options=self.getOrDefault(self.options))
        return other


def check_levels(n: int, what: str) -> None:
    if n > MAX_LEVELS:
        raise ValueError(f"{what}: {n} levels exceed the limit of {MAX_LEVELS}")


def lookup(pairs: list[tuple[Any, Any]], key: Column) -> Column:
    """The value that the (key, value) pairs hold for ``key``; null for other keys."""
    if not pairs:
        return F.lit(None)
    flat = []
    for k, v in pairs:
        flat += [F.lit(k), F.lit(v)]
    return F.when(key.isNotNull(), F.create_map(*flat)[key])


def quoted(name: str) -> Column:
    return F.col(f"`{name}`")
