"""The commonest keys of a table of counts, found without sorting it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def common_counts(counts: DataFrame, most: int) -> tuple[Column, dict[int, int]]:
    """Which rows of ``counts`` hold the commonest keys, at most ``most``, by their count ``n``; and how many keys have each step of ``n``.

    Keys of one step are all in or all out.  A step is a count up to 16;
    beyond, it joins counts less than 5 % apart, so there are few steps
    however large the table.
    """
    step = F.when(F.col("n") <= 16, F.col("n")).otherwise(F.floor(F.log2("n") * 16) - 47)
    sizes = {row.step: row["count"] for row in counts.groupBy(step.alias("step")).count().collect()}
    held, least = 0, max(sizes, default=0) + 1
    for size in sorted(sizes, reverse=True):
        held += sizes[size]
        if held > most:
            break
        least = size
    return step >= least, sizes
