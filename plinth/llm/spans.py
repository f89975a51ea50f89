"""Spans of text found by a scan: start and exclusive end in code points, and a kind given by number."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,kind:int>>"
_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())]))


def to_arrow(rows: list[list[tuple[int, int, int]]]) -> pa.Array:
    """Spans of many texts as one Arrow column."""
    return pa.array([[dict(zip(("start", "end", "kind"), s)) for s in spans] for spans in rows], _TYPE)


def listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def how_many(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
