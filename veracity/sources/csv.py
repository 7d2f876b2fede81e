"""Headered CSV with quoted, possibly multi-line text.

A quoted field may hold commas, quotes, line feeds and carriage returns, so
the files are read whole (``multiLine``), not split by line. Convert such a
file to Parquet once at ingestion; later jobs then read splittable columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veracity.functions.labels import NULL_MARKERS, null_markers_to_null

# Timestamps keep their microseconds in the text form.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Read a headered CSV under ``schema``; string cells equal to a null marker become null."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        cols.append(null_markers_to_null(c, markers).alias(field.name) if isinstance(field.dataType, T.StringType) else c)
    return df.select(*cols)


def csv_write(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headered CSV that ``csv_scan`` reads back unchanged; null is an empty field."""
    (
        df.write.mode(mode)
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k not in ("multiLine", "mode")})
        .option("quoteAll", "true")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
