"""Token counts of documents through a cache keyed by the digests of text and tokenizer.

Texts seen before, in this run or an earlier one, are not encoded again:
digests are joined to the stored counts, only the distinct texts without one
are encoded, and their counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from farelight.config import shared_folder
from farelight.llm.texts import ChunkCache, read_documents, slices, spaced_chunks

CACHE_SCHEMA = "digest binary, n_tokens long"
_SPACE = "▁"


class PieceCounter:
    """Counts a text's tokens as a sentencepiece model gives them.

    Where no piece of the vocabulary runs from a word into white space, each
    word with the white space before it is encoded once by itself.  A line
    feed, which no piece holds, then stands before it in the place of the
    text before.
    """

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        pieces = map(self._model.id_to_piece, range(self._model.get_piece_size()))
        keeps_text = all(self._model.normalize(t) == _SPACE + t.replace(" ", _SPACE) for t in ("a  b ", " \n\ta", "ﬁÅ"))
        self._by_word = keeps_text and not any(re.search(f"[^{_SPACE}]{_SPACE}|\n", piece) for piece in pieces)
        self._before = len(self._model.encode("\n"))
        self._cache = ChunkCache(self._count)

    def _count(self, missing: list[str]) -> Iterator[int]:
        return (len(ids) - self._before for ids in self._model.encode(["\n" + m for m in missing], num_threads=1))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, without begin or end; an empty text has none."""
        if not self._by_word:
            return [len(ids) for ids in self._model.encode(texts, num_threads=1)]
        # The model takes this character of a text for a space, too.
        spaced = (" " + text.replace(_SPACE, " ") if text else "" for text in texts)
        return list(map(sum, self._cache.values(list(map(spaced_chunks, spaced)))))


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model_file: str, cache_folder: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, in as many rows as ``docs`` has.

    ``cache_folder`` keeps the counts of each tokenizer under the digest of
    its ``model_file``; it may be new.  A null text counts as an empty one.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as file:
        model = file.read()
    cache = f"{cache_folder.rstrip('/')}/{hashlib.sha256(model).hexdigest()}"
    spark.range(0).selectExpr("cast(null as binary) as digest", "id as n_tokens").write.mode("append").parquet(cache)
    content = F.coalesce("text", F.lit(""))
    digests = docs.select("doc_id", content.alias("text"), F.unhex(F.sha2(content, 256)).alias("digest"))
    missing = digests.select("digest", "text").dropDuplicates(["digest"]).join(_stored(spark, cache), "digest", "left_anti")
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        counter = _counter(shared.value)
        for keys, texts in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(counter.count(texts), pa.int64())],
                                             ["digest", "n_tokens"])

    missing.select("digest", "text").mapInArrow(run, CACHE_SCHEMA).write.mode("append").parquet(cache)
    return (digests.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
            .join(_stored(spark, cache), "digest", "left").select("doc_id", "n_bytes", "n_tokens"))


def _stored(spark: SparkSession, cache: str) -> DataFrame:
    """Stored counts, one per digest even where two runs appended the same text."""
    return spark.read.schema(CACHE_SCHEMA).parquet(cache).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str, cache_folder: str | None = None) -> DataFrame:
    """Tokens of every document in the 32k piece vocabulary, and whether they exceed a context of 4,096.

    Without a ``cache_folder`` the run starts a new cache in the cluster's shared folder.
    """
    cache = cache_folder or f"{shared_folder(spark)}/farelight/token-counts-{uuid.uuid4().hex[:12]}"
    counts = count_tokens(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
