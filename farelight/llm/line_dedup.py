"""Dropping lines that many documents share, such as menus, notices and licences.

Lines are exploded, normalised and hashed; the documents of each hash are
counted, and those over the threshold go from every document.  Only hashes and
positions are shuffled for this.  What is left of a text is put together again
by position.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelight.config import shared_folder
from farelight.llm.texts import id_and_text, read_documents

LEAST_DOCUMENTS = 10
#: Hashes that may each hold more than this share of all repeated lines; so there are at most 1,000 of them.
HOT_SHARE = 0.001
_WHITE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with small letters for A to Z; other letters stay as they are."""
    bare = F.btrim(line, F.lit(_WHITE))
    # Spark's own lower() is faster, but changes other letters too.
    plain = F.octet_length(bare) == F.length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _in_frequent(lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """The lines with a hash of ``frequent``; no task gets all lines of a hot one."""
    total = frequent.agg(F.sum("documents")).first()[0] or 0
    hot = F.col("documents") > total * HOT_SHARE
    keys = lambda condition: frequent.where(condition).select("hash")
    beside_hot = lines.join(F.broadcast(keys(hot)), "hash", "left_anti")
    return lines.join(F.broadcast(keys(hot)), "hash", "left_semi").union(beside_hot.join(keys(~hot), "hash", "left_semi"))


def drop_frequent_lines(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_chars: int = 1) -> DataFrame:
    """``doc_id``, ``text`` without the lines that ``least_documents`` or more share, ``n_lines`` before and ``n_dropped``.

    Lines are compared by ``line_key``; those with keys under ``least_chars``
    characters stay.  All copies of a frequent line go, also within one
    document.  Each row of ``docs`` counts as a document, whatever its id, and
    gives one row; a null text counts as an empty one, which is one empty line.
    """
    spark = docs.sparkSession
    table = f"{shared_folder(spark)}/farelight/lines-{uuid.uuid4().hex[:12]}"
    texts = id_and_text(docs).withColumn("digest", F.unhex(F.sha2("text", 256)))
    key_hash = lambda key: F.when(F.length(key) >= least_chars, F.unhex(F.md5(key)))
    hashes = F.transform(F.transform(F.split("text", "\n"), line_key), key_hash)
    texts.select("doc_id", "digest", hashes.alias("hashes")).write.parquet(f"{table}/hashes")
    stored = spark.read.parquet(f"{table}/hashes")
    counts = stored.select(F.explode(F.array_distinct("hashes")).alias("hash")).where("hash is not null").groupBy("hash").agg(F.count("*").alias("documents"))
    counts.where(F.col("documents") >= least_documents).write.parquet(f"{table}/frequent")
    found = _in_frequent(stored.select("doc_id", "digest", F.posexplode("hashes").alias("position", "hash")), spark.read.parquet(f"{table}/frequent"))
    dropped = found.groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("text_digest")).agg(F.collect_set("position").alias("dropped"))
    marked = texts.join(dropped, texts["doc_id"].eqNullSafe(F.col("id")) & (F.col("digest") == F.col("text_digest")), "left")
    # The array around the lines has the text split once, not once for each position.
    left = F.transform(F.array(F.split("text", "\n")), lambda lines: F.struct(F.size(lines).cast("long").alias("n_lines"), F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce("dropped", F.array().cast("array<int>"))),
        lambda position: lines[position]).alias("kept")))[0]
    return marked.select("doc_id", left.alias("left")).select(
        "doc_id", F.array_join("left.kept", "\n").alias("text"), "left.n_lines", (F.col("left.n_lines") - F.size("left.kept")).alias("n_dropped"))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, those dropped because ten or more documents have them, and a digest of the text left."""
    kept = drop_frequent_lines(read_documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
