"""Readers and writers for the planning tables.

Inputs are Parquet tables named after their content (``deliveries.parquet``
and so on) in one folder.  Every reader declares its schema; CSV exports of
the hand-kept tables can be read with the same schemas.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetcast.sources.published import publish
from fleetcast.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    leading_index: bool = False,
) -> DataFrame:
    """Read a CSV export with a header row.

    Columns are taken by position, so headers with duplicate or odd names are
    harmless.  ``leading_index`` drops an exported row-number column first.
    """
    fields = list(schema.fields)
    if leading_index:
        fields = [T.StructField("_index", T.LongType(), True)] + fields
    df = spark.read.schema(T.StructType(fields)).option("header", True).csv(path)
    return df.drop("_index") if leading_index else df


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet, replacing (``overwrite``) or failing (``error``)."""
    if mode not in ("overwrite", "error", "errorifexists"):
        raise ValueError(f"unsupported write mode {mode!r}")
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Export ``df`` as CSV with a header."""
    df.write.mode(mode).option("header", True).csv(path)


def write_partitioned(df: DataFrame, path: str, by: str, mode: str = "overwrite") -> None:
    """Write one folder per value of ``by`` (an extract per cluster, for instance)."""
    df.write.mode(mode).partitionBy(by).parquet(path)


def run_id(source: str) -> str:
    """Short name of the input folder a run reads."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]


def stage_table(df: DataFrame, name: str, mode: str = "overwrite", source: str = "") -> DataFrame:
    """Publish a created table and return it read back.

    A rerun on the same input folder ``source`` becomes the table's newest version
    (``overwrite``) or fails (``error``); results of earlier runs stay readable.  Runs on
    other folders have tables of their own.  Reading the written table back gives later
    stages a short plan.
    """
    if mode not in ("overwrite", "error", "errorifexists"):
        raise ValueError(f"unsupported write mode {mode!r}")
    return publish(df, "tables", run_id(source), name, refuse=mode != "overwrite")
