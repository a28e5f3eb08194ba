"""Connected components of a graph that never leaves Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelight.config import shared_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked to over any number of links.

    ``links`` has the columns ``a`` and ``b`` (long); nodes without a link to
    another aren't returned.  Rounds of linking every neighbour to the
    smallest one, upwards and then downwards, end in one star for each
    component; their number grows with the logarithm of the longest path.
    Each round is written to the cluster's shared folder, so a lost executor
    costs one round's tasks at most.
    """
    spark = links.sparkSession
    folder = f"{shared_folder(spark)}/farelight/components-{uuid.uuid4().hex[:12]}"
    known, seen, turn = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None, 0
    while True:
        known.distinct().write.parquet(f"{folder}/{turn}")
        known = spark.read.parquet(f"{folder}/{turn}")
        state = known.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return known.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, turn = state, turn + 1
        known = _to_smallest(_to_smallest(known, upwards=True), upwards=False)


def _to_smallest(links: DataFrame, upwards: bool) -> DataFrame:
    """Link the larger (upwards) or the smaller neighbours of each node, and itself, to the smallest of them all."""
    around = links.union(links.select("b", "a")) if upwards else links
    smallest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = around.where("b > a") if upwards else around
    moved = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(smallest.select("a", "least")).where("a <> b").distinct()
