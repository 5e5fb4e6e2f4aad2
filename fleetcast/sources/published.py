"""Created tables, published as versions that never replace each other.

Every run writes into a folder of its own.  Only when that is complete does one line in
the table's log name it, so readers see the last complete version and results returned
earlier stay readable, whatever runs later.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetcast.session import remove_folder, shared_dir

_LOG = "version string, published_ns long, format string, columns string"
#: Versions that this process wrote, by table folder.
_written: dict[str, list[str]] = {}


def publish(df: DataFrame, *name: str, format: str = "parquet", by: str | None = None, refuse: bool = False) -> DataFrame:
    """Write ``df`` as the newest version of the table ``name`` and return it read back.

    ``name`` is the table's path under the shared folder.  ``format`` is ``parquet`` or
    ``csv`` (with a header); ``by`` makes a subfolder for each value of a column.  With
    ``refuse`` a table that has a version already is an error.
    """
    spark = df.sparkSession
    folder = shared_dir(spark, *name)
    if refuse and versions(spark, *name):
        raise FileExistsError(f"{folder} has been published already")
    version = uuid.uuid4().hex
    writer = df.write.mode("error").format(format)
    writer = writer.option("header", True) if format == "csv" else writer
    (writer.partitionBy(by) if by else writer).save(f"{folder}/versions/{version}")
    _written.setdefault(folder, []).append(version)
    entry = [(version, time.time_ns(), format, df.schema.json())]
    spark.createDataFrame(entry, _LOG).coalesce(1).write.mode("append").json(f"{folder}/log")
    return read_published(spark, *name, version=version)


def _log(spark: SparkSession, folder: str) -> list:
    try:
        return spark.read.schema(_LOG).json(f"{folder}/log").orderBy("published_ns", "version").collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def versions(spark: SparkSession, *name: str) -> list[str]:
    """Complete versions of a table, oldest first."""
    return [entry.version for entry in _log(spark, shared_dir(spark, *name))]


def read_published(spark: SparkSession, *name: str, version: str | None = None) -> DataFrame:
    """The newest version of a table, or a given one."""
    folder = shared_dir(spark, *name)
    found = [entry for entry in _log(spark, folder) if version in (None, entry.version)]
    if not found:
        raise FileNotFoundError(f"{folder} has no version {version or ''}".rstrip())
    entry = found[-1]
    schema = StructType.fromJson(json.loads(entry.columns))
    reader = spark.read.schema(schema).format(entry.format).option("header", True)
    return reader.load(f"{folder}/versions/{entry.version}").select(*(F.col(f"`{column}`") for column in schema.names))


def read_all_versions(spark: SparkSession, *name: str) -> DataFrame | None:
    """All versions of a table together, for tables that each run adds rows to.

    None before the first version.  The versions must be Parquet with the same columns.
    """
    folder = shared_dir(spark, *name)
    found = _log(spark, folder)
    if not found:
        return None
    schema = StructType.fromJson(json.loads(found[-1].columns))
    return spark.read.schema(schema).parquet(*(f"{folder}/versions/{entry.version}" for entry in found))


def remove_older_versions(spark: SparkSession, *name: str) -> int:
    """Delete what this process published of a table before its newest version.

    Results read from those versions can no longer be used.  Versions of other runs stay.
    Returns the number of versions deleted.
    """
    folder = shared_dir(spark, *name)
    newest = versions(spark, *name)[-1:]
    old = [version for version in _written.get(folder, []) if version not in newest]
    for version in old:
        remove_folder(spark, f"{folder}/versions/{version}")
    _written[folder] = [version for version in _written.get(folder, []) if version in newest]
    return len(old)
