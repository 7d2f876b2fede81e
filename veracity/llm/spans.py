"""Spans found in a text: ``(kind, start, end)`` in code points, ``end`` exclusive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    """The spans whose kind is one of ``kinds``."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of ``kind``."""
    return F.size(of_kinds(spans, [kind])).cast("long")


def written(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas; the empty string for none."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def digest(spans: Column) -> Column:
    """SHA-256 of the written spans, in lower-case hex."""
    return F.sha2(written(spans), 256)
