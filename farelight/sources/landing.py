"""Listing of landed raw files as ``(path, length, modified_at)`` rows.

``binaryFile`` lists files in parallel; only path, length and modification
time are selected, so file contents are never read.  Zero-byte files are not
listed by it, so they show up as missing, and both states need a fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """Files under ``root`` with paths relative to it, as the landing audit expects them."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    prefix = root.rstrip("/").split(":", 1)[-1]
    relative = F.substring_index(F.col("path"), prefix + "/", -1)
    return files.select(relative.alias("path"), F.col("length").cast("bigint").alias("length"),
                        F.col("modificationTime").cast(T.TimestampNTZType()).alias("modified_at"))
