"""Merkle fingerprints of documents, built from Spark's own functions.

A text's lines are its paragraphs.  The leaves are runs of a few words in
them; words with certain hashes start a new one.  A paragraph whose digest
ends in certain digits closes a section.  So an edit moves no border but its
own.  Paragraphs are hashed from their leaves, sections from their paragraphs
and the root from its sections: equal roots mean equal texts, and only
sections that differ need a look to find the paragraphs edited.  How alike two
texts are follows from the leaves that they share.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelight.config import shared_folder
from farelight.llm.texts import id_and_text, read_documents

#: Hexadecimal digits of which a section's last paragraph has one at the end of its digest: a quarter of all paragraphs.
SECTION_ENDS = "048c"
#: One in so many words starts a leaf.
LEAF_WORDS = 8
#: Where a word starts: after white space, and after each letter of scripts that put none between words.
_WORD_START = r"(?<=[\s\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])(?=\S)"
#: Marks the start of a leaf; a text's own such character is followed by another digit.
_MARK, _CUT = "\x1e", "\x1e1"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def paragraph_leaves(text: Column) -> Column:
    """For each paragraph, the digests of its leaves."""
    starts = lambda word: F.pmod(F.xxhash64(F.rtrim(word)), F.lit(LEAF_WORDS)) == 0
    words = F.split(F.replace(text, F.lit(_MARK), F.lit(_MARK + "0")), _WORD_START)
    marked = F.array_join(F.transform(words, lambda word: F.when(starts(word), F.concat(F.lit(_CUT), word)).otherwise(word)), "")
    return F.transform(F.split(marked, "\n"), lambda paragraph: F.transform(
        F.split(F.regexp_replace(paragraph, "^" + _CUT, ""), _CUT), lambda leaf: F.sha2(leaf, 256)))


def leaf_hashes(leaves: Column) -> Column:
    """Short hashes of the distinct leaves of all paragraphs."""
    return F.array_distinct(F.transform(F.flatten(leaves), lambda leaf: F.xxhash64(leaf)))


def merkle_tree(text: Column) -> Column:
    """Struct of the ``root`` digest, the ``sections``, each with its ``digest`` and those of its ``paragraphs``, and hashes of the ``leaves``."""
    # No leaf has a line break, so none can pass for a list of digests.
    digest = lambda leaves: F.when(F.size(leaves) == 1, leaves[0]).otherwise(F.sha2(F.concat(F.lit("\n"), F.array_join(leaves, "")), 256))

    def sections(leaves: Column) -> Column:
        digests = F.concat(F.array_join(F.transform(leaves, digest), ","), F.lit(","))
        parts = F.split(F.rtrim(F.regexp_replace(digests, f"([{SECTION_ENDS}]),(?=.)", "$1;"), F.lit(",")), ";")
        return F.transform(parts, lambda part: F.struct(F.sha2(part, 256).alias("digest"), F.split(part, ",").alias("paragraphs")))

    def tree(leaves: Column) -> Column:
        return _with(sections(leaves), lambda found: F.struct(
            F.sha2(F.array_join(F.transform(found, lambda section: section.digest), ""), 256).alias("root"),
            found.alias("sections"), leaf_hashes(leaves).alias("leaves")))

    return _with(paragraph_leaves(text), tree)


def edited_paragraphs(before: Column, after: Column) -> Column:
    """Digests of the paragraphs of ``after`` that ``before`` lacks, looked for in differing sections alone."""
    known = F.transform(before.sections, lambda section: section.digest)
    old = F.array_distinct(F.flatten(F.transform(before.sections, lambda section: section.paragraphs)))
    differing = F.filter(after.sections, lambda section: ~F.array_contains(known, section.digest))
    return F.array_except(F.flatten(F.transform(differing, lambda section: section.paragraphs)), old)


def likeness(one: Column, other: Column) -> Column:
    """Leaves that both have, as a share of those of the longer list."""
    return F.size(F.array_intersect(one, other)) / F.greatest(F.size(one), F.size(other))


def _in_order(texts: DataFrame) -> DataFrame:
    """Each id with the id and length of the document before it, by descending id and the last before the first."""
    spark = texts.sparkSession
    table = f"{shared_folder(spark)}/farelight/order-{uuid.uuid4().hex[:12]}"
    sizes = texts.groupBy("doc_id").agg(F.max(F.length("text")).alias("size"))
    sizes.repartitionByRange(F.col("doc_id").desc_nulls_last()).withColumn("part", F.spark_partition_id()).write.parquet(table)
    sizes = spark.read.parquet(table).withColumn("own", F.struct("doc_id", "size"))
    lasts = sizes.groupBy("part").agg(F.min("own").alias("last"))
    parts = Window.orderBy("part")
    whole = parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    lasts = lasts.select("part", F.coalesce(F.lag("last").over(parts), F.last("last").over(whole)).alias("part_before"))
    before = F.lag("own").over(Window.partitionBy("part").orderBy(F.col("doc_id").desc_nulls_last()))
    ordered = sizes.withColumn("before", before).join(F.broadcast(lasts), "part")
    before = F.coalesce("before", "part_before")
    return ordered.select(F.col("doc_id").alias("id"), before.doc_id.alias("before_id"), F.floor(before["size"] / 3).cast("int").alias("taken"))


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of an edited copy, and how alike they and the next document are.

    The next document has the next smaller ``doc_id``; after the smallest
    comes the largest.  The edited copy has the last third of the characters
    replaced by the next document's first as many, or all it has.  A null
    text counts as an empty one.  Of rows that share an id, each is
    fingerprinted, and the least text serves as the next one.
    """
    texts = id_and_text(docs)
    placed = texts.join(_in_order(texts), texts["doc_id"].eqNullSafe(F.col("id")))
    following = placed.groupBy("before_id").agg(F.min(F.struct(
        F.substring("text", F.lit(1), F.col("taken")).alias("start"), leaf_hashes(paragraph_leaves(F.col("text"))).alias("leaves"))).alias("next"))
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring(F.col("next.start"), F.lit(1), third))
    both = texts.join(following, texts["doc_id"].eqNullSafe(F.col("before_id"))).withColumn("edited", edited)
    trees = both.select("doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                        merkle_tree(F.col("text")).alias("tree"), merkle_tree(F.col("edited")).alias("edited_tree"),
                        F.col("next.leaves").alias("next_leaves"))
    return trees.select("doc_id", "n_chars", "edited_sha256", F.col("tree.root").alias("fingerprint"),
                        F.col("edited_tree.root").alias("edited_fingerprint"),
                        likeness(F.col("tree.leaves"), F.col("edited_tree.leaves")).alias("near_edited"),
                        likeness(F.col("tree.leaves"), F.col("next_leaves")).alias("near_next"),
                        F.size(edited_paragraphs(F.col("tree"), F.col("edited_tree"))).cast("long").alias("n_edited_paragraphs"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of every document, of an edited copy, and their likeness."""
    return fingerprint_with_edits(read_documents(spark, folder))
