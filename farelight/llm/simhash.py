"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most ``d`` bits agree in at least ``s`` of
``d + s`` blocks.  So every choice of ``s`` blocks is a key, fingerprints meet
where they share one, and the number of differing bits decides.  Only
distinct fingerprints take part, and a group that shares a key gives a
spanning forest of its links, not all its pairs.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelight.config import shared_folder
from farelight.llm.components import connected_components
from farelight.llm.texts import free_name, id_and_text, read_documents, slices

SHINGLE_WORDS, MOST_DIFFERING_BITS, SHARED_BLOCKS = 4, 4, 3
#: Fingerprints of one key that a task compares at most; larger groups are compared part by part, each with each.
LARGEST_GROUP = 20_000


def fingerprint(text: str, words_each: int) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit integer; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(words_each, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[start:end], 42) for start, end in zip(starts, ends)], "<u8")
    return int(np.packbits(_bit_counts(hashes) * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest first."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return counts


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``digest`` of every whole text; the fingerprints of null and empty texts are 0."""
    def run(batches):
        for doc_ids, texts in slices(batches):
            found = [fingerprint(text, words_each) for text in texts]
            digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(found, pa.int64()), pa.array(digests, pa.string())],
                                             ["doc_id", "fingerprint", "digest"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, fingerprint long, digest string")


def block_keys(value: Column, bits: int, shared: int) -> Column:
    """The fingerprint's bits under each choice of ``shared`` blocks, hashed with the choice."""
    edges = [round(64 * i / (bits + shared)) for i in range(bits + shared + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    chosen = [sum(choice) for choice in combinations(masks, shared)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in chosen]
    return F.array(*(F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(mask).cast("long"))) for i, mask in enumerate(signed)))


def spanning_links(values: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Links of at most ``bits`` differing bits that connect all of ``values`` that such links connect."""
    left = values
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            value = reached.pop()
            near = np.bitwise_count((left ^ value).view(np.uint64)) <= bits  # of a signed number it counts the magnitude's bits
            if near.any():
                yield from ((int(value), int(other)) for other in left[near])
                reached.extend(left[near])
                left = left[~near]


def links(distinct: DataFrame, bits: int = MOST_DIFFERING_BITS, shared: int = SHARED_BLOCKS) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct ``fingerprint`` values as all pairs of at most ``bits`` differing bits do."""
    keys = distinct.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), bits, shared)).alias("key"))
    large = keys.groupBy("key").count().where(F.col("count") > LARGEST_GROUP)
    parts = large.select("key", F.ceil(F.col("count") / (LARGEST_GROUP / 2)).cast("int").alias("parts"))
    # Each part of a large group meets each other one under the pair of their numbers.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other))
    met = keys.join(parts, "key", "left").select(
        "key", "fingerprint", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(pairs.cast("array<int>"))).alias("pair"))

    def run(batches):
        for group in _groups(batches):
            found = list(spanning_links(group, bits))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*found)], ["a", "b"])

    return met.repartition("key", "pair").sortWithinPartitions("key", "pair").mapInArrow(run, "a long, b long")


def _groups(batches) -> Iterator[np.ndarray]:
    """Fingerprints that share key and pair, where there are two or more, from sorted batches."""
    rest = np.zeros((3, 0), np.int64)
    for batch in batches:
        columns = np.stack([batch[name].to_numpy().astype(np.int64) for name in ("key", "pair", "fingerprint")])
        rest = np.concatenate([rest, columns], axis=1)
        starts = np.flatnonzero(np.r_[True, (np.diff(rest[:2]) != 0).any(axis=0)])
        for i in np.flatnonzero(np.diff(starts) > 1):
            yield rest[2, starts[i]:starts[i + 1]]
        rest = rest[:, starts[-1]:]
    if rest.shape[1] > 1:
        yield rest[2]


def _stored_fingerprints(docs: DataFrame, words_each: int) -> DataFrame:
    table = f"{shared_folder(docs.sparkSession)}/farelight/fingerprints-{uuid.uuid4().hex[:12]}"
    fingerprints(docs, words_each).write.parquet(table)
    return docs.sparkSession.read.parquet(table)


def _firsts(prints: DataFrame, first: Column, bits: int) -> DataFrame:
    """Each distinct ``fingerprint`` with the least value of ``first`` in its group, as ``first``."""
    distinct = prints.groupBy("fingerprint").agg(F.min(first).alias("own_first"))
    roots = connected_components(links(distinct, bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    return rooted.join(rooted.groupBy("root").agg(F.min("own_first").alias("first")), "root").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, bits: int = MOST_DIFFERING_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  All
    documents without words have one fingerprint and so are linked.  Repeated
    rows stay.
    """
    prints = _stored_fingerprints(docs, words_each)
    firsts = _firsts(prints, F.col("doc_id"), bits).select("fingerprint", F.col("first").alias("component_id"))
    return prints.select("doc_id", "fingerprint").join(firsts, "fingerprint")


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with all columns.

    It is the one with the smallest id, and of several with that id the one
    with the least digest; those without an id come last.
    """
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"))
    kept = _firsts(_stored_fingerprints(docs, SHINGLE_WORDS), order, MOST_DIFFERING_BITS).select("first.kept_id", "first.kept_digest").distinct()
    name = free_name(docs, "digest")
    marked = docs.withColumn(name, F.sha2(F.coalesce("text", F.lit("")), 256))
    same = marked["doc_id"].eqNullSafe(kept["kept_id"]) & (marked[name] == kept["kept_digest"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", name]).drop(name)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
