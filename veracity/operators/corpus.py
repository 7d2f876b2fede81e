"""Building the labelled corpus ``(doc_id, text, label)`` from landed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veracity.functions.labels import LABEL_WORDS, NULL_MARKERS, label_is_valid, normalize_label, null_markers_to_null

TEXT_FIELDS = ("title", "text", "subject")


def text_columns(df: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> list[str]:
    """The fields of ``fields`` present in ``df``; if none, every string column in table order."""
    present = [c for c in fields if c in df.columns]
    if present:
        return present
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def build_text(
    df: DataFrame,
    fields: Sequence[str] = TEXT_FIELDS,
    null_text: str | None = "nan",
    markers: Sequence[str] = NULL_MARKERS,
) -> Column:
    """The text of a row: its text columns joined by one space.

    A missing cell (null or a CSV null marker) becomes ``null_text``; with
    ``null_text=None`` missing cells and their separators are skipped.
    """
    columns = text_columns(df, fields)
    if not columns:
        raise ValueError("table has no text columns")
    parts = []
    for name in columns:
        cell = null_markers_to_null(F.col(name), markers)
        parts.append(cell if null_text is None else F.coalesce(cell, F.lit(null_text)))
    return F.concat_ws(" ", *parts)


def select_text_label(df: DataFrame, text_col: str, label_col: str) -> DataFrame:
    """The caller's text and label columns renamed to ``text`` and ``label``; the rest dropped."""
    return df.select(F.col(text_col).alias("text"), F.col(label_col).alias("label"))


def union_labeled(
    sources: Sequence[tuple[DataFrame, int]],
    id_col: str = "article_id",
    fields: Sequence[str] = TEXT_FIELDS,
    null_text: str | None = "nan",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tag each per-class table with its label and stack them (UNION ALL), every row kept."""
    parts = []
    for df, label in sources:
        extra = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in keep]
        parts.append(df.select(F.col(id_col), build_text(df, fields, null_text).alias("text"), F.lit(int(label)).alias("label"), *extra))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def labelled_export(
    df: DataFrame,
    text_col: str,
    label_col: str,
    id_col: str | None = None,
    words: Mapping[str, int] = LABEL_WORDS,
) -> DataFrame:
    """A single labelled export as ``text``, ``label``, ``valid`` and the raw label.

    ``text`` is the text column with CSV null markers as null; ``label`` the
    normalised class (non-strict); ``valid`` is false for values that map to
    neither class.
    """
    keep = [F.col(id_col)] if id_col else []
    raw = F.col(label_col)
    return df.select(
        *keep,
        null_markers_to_null(F.col(text_col)).alias("text"),
        normalize_label(raw, strict=False, words=words).alias("label"),
        label_is_valid(raw, words).alias("valid"),
        raw.alias("raw_label"),
    )


def drop_missing(df: DataFrame, cols: Sequence[str] = ("text", "label")) -> DataFrame:
    """Drop rows with a null in any of ``cols``; blank text stays."""
    return df.na.drop(subset=list(cols))


def preview(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col``."""
    return df.orderBy(F.col(order_col).asc_nulls_last()).limit(n)


def label_counts(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per non-null label, largest first, ties by label."""
    return (
        df.where(F.col(label_col).isNotNull())
        .groupBy(F.col(label_col).alias("label"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc("label"))
    )


def repeated_texts(df: DataFrame, id_col: str = "article_id") -> DataFrame:
    """Texts held by two or more rows, with their row count, distinct ids and sorted labels."""
    return (
        df.groupBy("text")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(id_col).alias("articles"),
            F.array_sort(F.collect_set("label")).alias("labels"),
        )
        .where(F.col("rows") >= 2)
    )


def crosstab_share(df: DataFrame, group_col: str, label_col: str = "label") -> DataFrame:
    """Rows per (group, label) and their share of the group's rows."""
    counts = df.groupBy(group_col, label_col).agg(F.count(F.lit(1)).alias("rows"))
    group_rows = F.sum("rows").over(Window.partitionBy(group_col))
    return counts.withColumn("share", F.col("rows") / group_rows)
