"""Sinks: the split corpus table and per-run metrics documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.operators.sampling import SPLITS


def write_splits(df: DataFrame, path: str, split_col: str = "split", mode: str = "overwrite") -> None:
    """Write the corpus as one Parquet table partitioned by split (text kept byte for byte)."""
    df.write.mode(mode).partitionBy(split_col).parquet(path)


def read_splits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def split_sizes_table(spark: SparkSession, df: DataFrame, split_col: str = "split", splits: Sequence[str] = SPLITS) -> DataFrame:
    """Rows per split, every split present even when empty."""
    names = spark.createDataFrame([(s,) for s in splits], "split string")
    counts = df.groupBy(F.col(split_col).alias("split")).agg(F.count(F.lit(1)).alias("rows"))
    return names.join(counts, "split", "left").select("split", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def split_class_sizes(df: DataFrame, split_col: str = "split", label_col: str = "label") -> DataFrame:
    """Rows per split and class."""
    return df.groupBy(F.col(split_col).alias("split"), F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def write_metrics_documents(docs: DataFrame, path: str, key_col: str, mode: str = "overwrite") -> None:
    """One JSON document per key, each in its own folder ``key_col=<value>``."""
    docs.select(key_col, "metrics").repartition(key_col).write.mode(mode).partitionBy(key_col).text(path)


def read_metrics_documents(spark: SparkSession, path: str, key_col: str) -> DataFrame:
    """The documents with their keys as written; without a schema, a key like ``007`` would come back as a number."""
    documents = spark.read.schema(f"value string, `{key_col}` string").text(path)
    return documents.select(key_col, F.col("value").alias("metrics"))


def write_metrics_summary(docs: DataFrame, path: str, key_col: str, mode: str = "overwrite") -> None:
    """One JSON object that holds the document of every key, in order of the keys."""
    name = F.to_json(F.array(F.col(key_col).cast("string")))
    entry = F.concat(F.substring(name, F.lit(2), F.length(name) - 2), F.lit(":"), F.col("metrics"))
    entries = F.array_join(F.sort_array(F.collect_list(entry)), ",")
    docs.agg(F.concat(F.lit("{"), entries, F.lit("}")).alias("value")).write.mode(mode).text(path)
