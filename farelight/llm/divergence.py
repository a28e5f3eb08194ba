"""How far the sources of a language differ in the words that they use.

Terms are counted for each language and source in Spark.  The counts form a
matrix of groups and terms, mostly empty.  It is dealt to tasks in tiles, and
each tile is a K-squared tree: a quadrant is split in four until it is empty
or a single cell.  Two groups are compared by walking their trees together.
Where both have an empty quadrant every term adds the same, so this is priced
once for all terms, and only the cells that either group uses are looked at.
All figures are whole numbers, so the order of the sums doesn't matter.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelight.config import shared_folder
from farelight.llm.texts import read_documents, slices

LEAST_DOCUMENTS, TOP_TERMS = 10, 10
#: Groups and terms of a tile, about; so a task's memory is bounded however many there are.
TILE_GROUPS, TILE_TERMS = 32, 1024
#: Distinct terms that a task counts before it hands them on.
_MOST_COUNTED = 300_000
_TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def term_counts(docs: DataFrame) -> DataFrame:
    """``documents`` that have each term and its ``occurrences``, by ``lang`` and ``source``; the rows of one term are still to be added up.

    Terms are runs of letters and other characters beyond ASCII; A to Z are
    made small.
    """
    def rows(groups):
        for group, (occurrences, documents) in groups.items():
            terms = list(occurrences)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([name] * len(terms), pa.string()) for name in group), pa.array(terms, pa.string()),
                 pa.array([documents[term] for term in terms], pa.int64()), pa.array(list(occurrences.values()), pa.int64())],
                ["lang", "source", "term", "documents", "occurrences"])

    def run(batches):
        groups = defaultdict(lambda: (Counter(), Counter()))
        for names, texts in slices(batches):
            for name, text in zip(names, texts):
                occurrences, documents = groups[name["lang"], name["source"]]
                terms = _TERM.findall(text.encode().lower().decode())
                occurrences.update(terms)
                documents.update(set(terms))
            if sum(len(occurrences) for occurrences, _ in groups.values()) > _MOST_COUNTED:
                yield from rows(groups)
                groups.clear()
        yield from rows(groups)

    text = F.coalesce("text", F.lit(""))
    return docs.select(F.struct(*_group(docs)).alias("group"), text.alias("text")).mapInArrow(
        run, "lang string, source string, term string, documents long, occurrences long")


def _group(docs: DataFrame) -> list[Column]:
    return [F.coalesce(docs[name], F.lit("")).alias(name) for name in ("lang", "source")]


def _whole_quotient(one: Column, other: Column) -> Column:
    return F.call_function("div", one, other)


def share(occurrences: Column, size: Column) -> Column:
    """A term's share of a group of ``size``, smoothed, in billionths; at least 1."""
    scaled = F.lit(10**9).cast("decimal(10,0)") * (occurrences + 2).cast("decimal(20,0)")
    return 1 + _whole_quotient(scaled, size)


def gap(p, q):
    """How much two shares add to a divergence; of columns or numpy arrays."""
    squared = (p - q) * (p - q)
    return _whole_quotient(squared, p + q) if isinstance(p, Column) else squared // (p + q)


class CountTree:
    """A K-squared tree over the non-zero cells of a matrix, split in square parts side by side.

    ``levels[i][row, column]`` tells whether the quadrant of 2^i rows and
    columns there has such cells.
    """

    def __init__(self, cells: np.ndarray, side: int):
        self.rows, columns = cells.shape
        padded = np.zeros((side, -(-columns // side) * side), bool)
        padded[:self.rows, :columns] = cells != 0
        self.levels = [padded]
        while len(self.levels[-1]) > 1:
            last = self.levels[-1]
            self.levels.append(last[::2, ::2] | last[1::2, ::2] | last[::2, 1::2] | last[1::2, 1::2])


def cells_in_use(one: CountTree, other: CountTree, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``one``, row of ``other`` and column of the cells that are not zero in both.

    With ``same`` the trees are one, and each pair of rows comes once.
    """
    top = len(one.levels) - 1
    column = np.arange(one.levels[top].shape[1])
    row = other_row = np.zeros_like(column)
    for level in range(top, -1, -1):
        used = one.levels[level][row, column] | other.levels[level][other_row, column]
        used &= (row << level < one.rows) & (other_row << level < other.rows)
        if same:
            used &= row <= other_row if level else row < other_row
        row, other_row, column = row[used], other_row[used], column[used]
        if level:
            step = np.arange(8)[:, None]
            row, other_row, column = ((2 * row + (step >> 2)).ravel(), (2 * other_row + (step >> 1 & 1)).ravel(), (2 * column + (step & 1)).ravel())
    return row, other_row, column


def pair_values(shares: np.ndarray, others: np.ndarray, absent: np.ndarray, others_absent: np.ndarray, terms: int, same: bool) -> np.ndarray:
    """Divergence of each row of ``shares`` from each one of ``others``, over ``terms`` terms.

    A share of 0 stands for a term that the group lacks; its real share is in
    ``absent``.  With ``same`` only the pairs above the diagonal are filled.
    """
    side = 1 << (max(len(shares), len(others)) - 1).bit_length()
    tree = CountTree(shares, side)
    row, other_row, column = cells_in_use(tree, tree if same else CountTree(others, side), same)
    both_lack = gap(absent[:, None], others_absent[None, :])
    p, q = shares[row, column], others[other_row, column]
    found = gap(np.where(p, p, absent[row]), np.where(q, q, others_absent[other_row]))
    values = terms * both_lack
    np.add.at(values, (row, other_row), found - both_lack[row, other_row])
    return values


def _compare_tile(table: pa.Table) -> pa.Table:
    """Divergences of the groups of a tile over its terms, both ways.

    The rows without a term list the groups, with their share of a term that
    they lack and the number of terms to price that way.
    """
    tile = table.to_pandas()
    listed = tile["term"].isna()
    groups, cells = tile[listed].sort_values("source"), tile[~listed]
    columns, column = np.unique(cells["term"].to_numpy(str), return_inverse=True)
    blocks = sorted({tile["block"].iat[0], tile["other_block"].iat[0]})
    sides = []
    for block in blocks:
        mine = groups[groups["own_block"] == block]
        own = (cells["own_block"] == block).to_numpy()
        shares = np.zeros((len(mine), max(len(columns), 1)), np.int64)
        shares[np.searchsorted(mine["source"].to_numpy(object), cells["source"].to_numpy(object)[own]), column[own]] = cells["share"].to_numpy()[own]
        sides.append((mine["source"].to_numpy(object), shares, mine["share"].to_numpy(np.int64)))
    (names, shares, absent), (other_names, others, others_absent) = sides[0], sides[-1]
    if not len(names) or not len(other_names):
        return _PAIRS.empty_table()
    same = len(sides) == 1
    values = pair_values(shares, others, absent, others_absent, int(groups["terms"].iat[0]), same)
    one, other = np.triu_indices(len(names), 1) if same else map(np.ravel, np.indices(values.shape))
    found = values[one, other]
    return pa.table([pa.array([tile["lang"].iat[0]] * (2 * len(found)), pa.string()), pa.array([*names[one], *other_names[other]], pa.string()),
                     pa.array([*other_names[other], *names[one]], pa.string()), pa.array(np.r_[found, found])], schema=_PAIRS)


_PAIRS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source of a language is from each other one, and which terms it has more of than the language.

    A language keeps the terms that ``least_documents`` of its documents or
    more have.  ``part`` is ``pair`` for the divergence of ``source`` from the
    source in ``item``, and ``term`` for what the term in ``item`` adds to that
    from the whole language, for the ``top_terms`` largest.  ``rank`` counts
    from 1 in each group and part, by falling ``value``; ties go by ``item``.
    A null text, language or source counts as an empty one.  Each row of
    ``docs`` counts as a document.  A source without kept terms is still
    compared; the only source of a language has no ``pair`` rows.
    """
    spark = docs.sparkSession
    table = f"{shared_folder(spark)}/farelight/terms-{uuid.uuid4().hex[:12]}"
    counted = term_counts(docs).groupBy("lang", "source", "term").agg(*(F.sum(c).alias(c) for c in ("documents", "occurrences")))
    counted.write.parquet(f"{table}/counts")
    counts = spark.read.parquet(f"{table}/counts")
    vocabulary = counts.groupBy("lang", "term").agg(F.sum("documents").alias("found_in"), F.sum("occurrences").alias("in_lang"))
    kept = counts.join(vocabulary.where(F.col("found_in") >= least_documents), ["lang", "term"])
    kept.select("lang", "source", "term", "occurrences", "in_lang").write.parquet(f"{table}/kept")
    kept = spark.read.parquet(f"{table}/kept")

    # Figures of each group and of its language; small beside the counts.
    sizes = kept.groupBy("lang", "source").agg(F.sum("occurrences").alias("occurrences"))
    terms = kept.groupBy("lang", "term").agg(F.first("in_lang").alias("in_lang")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("in_lang").alias("in_lang"))
    groups = docs.select(*_group(docs)).distinct().join(sizes, ["lang", "source"], "left")
    langs = groups.groupBy("lang").agg(F.count("*").alias("groups")).join(terms, "lang", "left").select(
        "lang", F.coalesce("terms", F.lit(0)).alias("terms"), (F.coalesce("in_lang", F.lit(0)) + 2 * F.coalesce("terms", F.lit(0))).alias("lang_size"),
        F.ceil(F.col("groups") / TILE_GROUPS).cast("int").alias("blocks"), F.greatest(F.lit(1), F.ceil(F.col("terms") / TILE_TERMS)).cast("int").alias("tiles"))
    groups.join(langs, "lang").withColumn("size", F.coalesce("occurrences", F.lit(0)) + 2 * F.col("terms")).drop("occurrences").write.parquet(f"{table}/groups")
    groups = spark.read.parquet(f"{table}/groups")
    cells = kept.join(groups, ["lang", "source"]).withColumn("share", share(F.col("occurrences"), F.col("size")))

    found = _pair_divergences(cells, groups).withColumn("part", F.lit("pair"))
    in_lang = share(F.col("in_lang"), F.col("lang_size"))
    more = cells.withColumn("lang_share", in_lang).where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), gap(F.col("share"), F.col("lang_share")).alias("value"), F.lit("term").alias("part"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(found).unionByName(ranked(more).where(F.col("rank") <= top_terms)).select("lang", "source", "part", "item", "value", "rank")


def _pair_divergences(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` for each ``source`` and each other one (``item``) of its ``lang``."""
    block, tile = F.pmod(F.xxhash64("source"), F.col("blocks")).cast("int"), F.pmod(F.xxhash64("term"), F.col("tiles")).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["lang", "source", "term", "share", "terms", "own_block", "tile", F.least("own_block", "met").alias("block"), F.greatest("own_block", "met").alias("other_block")]
    used = cells.withColumns({"own_block": block, "tile": tile, "terms": F.lit(0).cast("long"), "met": met}).select(*columns)
    # A size of 0 belongs to a language without terms, where nothing is to be priced.
    absent = share(F.lit(0), F.greatest("size", F.lit(1)))
    listed = groups.withColumns({"own_block": block, "share": absent, "term": F.lit(None).cast("string"), "met": met}).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).withColumn("terms", F.when(F.col("tile") == 0, F.col("terms")).otherwise(0)).select(*columns)
    tiles = used.union(listed).groupBy("lang", "tile", "block", "other_block")
    partial = tiles.applyInArrow(_compare_tile, "lang string, source string, item string, value long")
    return partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of the documents, and the terms that set each one apart."""
    return source_divergence(read_documents(spark, folder))
