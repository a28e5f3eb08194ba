"""Language-model scores of documents: a word-count baseline and a causal self-attention model.

Both learn from all documents but a held-out fold.  Words and pairs of subword
ids are counted over the whole of it.  The attention model is trained where
the data lies: each task trains its own copy on a fixed share of its documents,
Spark averages the copies parameter by parameter, and the next round starts
there.  Texts are tokenized once, into a table that all steps read.
"""

from __future__ import annotations

import os
import uuid
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelight.config import shared_folder
from farelight.llm import attention
from farelight.llm.counts import common_counts
from farelight.llm.packing import SLICE_CHARS, WordEncoder, id_width, read_definition, vocabulary_size
from farelight.llm.texts import id_and_text, kept_in_worker, read_documents, slices

#: Words whose counts every task holds; those of rarer words are joined.
FREQUENT_WORDS = 500_000
#: Pairs of ids whose counts every task holds; those of rarer pairs are joined.
FREQUENT_PAIRS = 1_000_000
#: Packed ids that a task trains on at once.
TRAINED_BYTES = 1_500_000
#: Rounds of training.  Each takes its own share of the documents, so every one trains the attention model once.
ROUNDS = 4


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one of seven folds by the CRC-32 of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 7 == 2


def word_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes that stand for the different words of texts; for each word in turn, the place of its hash and of its text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.string())))
    words, text_of = lists.flatten(), np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    # White space at a text's start or end leaves an empty word there.
    real = pc.not_equal(words, "")
    found = words.filter(real).dictionary_encode()
    different = found.dictionary.to_numpy(zero_copy_only=False)
    keys = np.fromiter(map(xxhash.xxh64_intdigest, different), np.uint64, len(different)).view(np.int64)
    return keys, found.indices.to_numpy(), text_of[np.asarray(real, bool)]


def encode_texts(texts: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``doc_id``, ``text`` and its packed ``ids``, ended by ``end_id``."""
    shared = texts.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        encoder = kept_in_worker(WordEncoder, shared.value)
        for doc_ids, part in slices(batches, SLICE_CHARS):
            ids = encoder.encode(part, end_id)
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(part, pa.string()), pa.array(ids, pa.binary())],
                                             ["doc_id", "text", "ids"])

    return texts.mapInArrow(run, "doc_id long, text string, ids binary")


def count_words_and_pairs(encoded: DataFrame, width: str, size: int, end_id: int) -> DataFrame:
    """``is_pair``, ``key`` and ``n`` of every word and pair of ids; ``end_id`` stands before a text.

    A pair's key is its first id times ``size``, the vocabulary's, plus its second.
    """
    def run(batches):
        for packed, part in slices(batches, SLICE_CHARS):
            keys, key_of, _ = word_keys(part)
            yield _counts(False, keys, np.bincount(key_of, minlength=len(keys)))
            ids = np.frombuffer(b"".join(packed), width).astype(np.int64)
            yield _counts(True, *np.unique(np.append(end_id, ids[:-1]) * size + ids, return_counts=True))

    counts = encoded.select("ids", "text").mapInArrow(run, "is_pair boolean, key long, n long")
    return counts.groupBy("is_pair", "key").agg(F.sum("n").alias("n"))


def _counts(is_pair: bool, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), is_pair)), pa.array(keys, pa.int64()), pa.array(counts, pa.int64())],
                                      ["is_pair", "key", "n"])


def count_groups(pairs: DataFrame, subwords: attention.Subwords) -> tuple[np.ndarray, np.ndarray]:
    """How often the pairs of each of ``attention.pair_groups`` occur, and how many different ones there are."""
    shared = pairs.sparkSession.sparkContext.broadcast(subwords)

    def run(batches):
        for batch in batches:
            groups = attention.pair_groups(shared.value, batch["key"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(groups), batch["n"]], ["place", "n"])

    found = pairs.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).toArrow()
    totals, distinct = np.zeros((2, len(subwords.class_of) * attention.CLASSES))
    totals[found["place"].to_numpy()], distinct[found["place"].to_numpy()] = found["n"].to_numpy(), found["distinct"].to_numpy()
    return totals, distinct


def pair_gains(pairs: DataFrame, subwords: attention.Subwords, totals: np.ndarray, log_rest: np.ndarray) -> DataFrame:
    """``key`` of each pair and its ``gain``: how far its log probability exceeds that of a pair without a count."""
    shared = pairs.sparkSession.sparkContext.broadcast((subwords, totals, log_rest))

    def run(batches):
        known, sums, rest = shared.value
        for batch in batches:
            keys = batch["key"].to_numpy()
            chances = attention.pair_chances(known, keys, batch["n"].to_numpy(), sums, np.exp(rest))
            gains = np.log(chances) - known.log_within[keys % len(known.class_of)] - rest[attention.pair_groups(known, keys)]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(gains.astype(float))], ["key", "gain"])

    return pairs.mapInArrow(run, "key long, gain double")


def training_round(ids: Column, doc_id: Column) -> Column:
    """Number of the round in which a document trains the attention model."""
    return F.pmod(F.xxhash64(ids, doc_id), F.lit(ROUNDS))


def train_attention(encoded: DataFrame, width: str, subwords: attention.Subwords, start: np.ndarray, end_id: int) -> np.ndarray:
    """Parameters trained on all documents of ``encoded``, each in one round."""
    spark = encoded.sparkSession
    for turn in range(ROUNDS):
        shared = spark.sparkContext.broadcast((subwords, start))

        def run(batches):
            known, vector = shared.value
            trained = 0
            for batch in batches:
                packed = [x.as_buffer() for x in batch["ids"]]
                part_of = np.cumsum([x.size for x in packed]) // TRAINED_BYTES
                for _, part in groupby(zip(part_of, packed), itemgetter(0)):
                    ids = [np.frombuffer(x, width) for _, x in part]
                    vector = attention.train_on(vector, known, ids, end_id)
                    trained += sum(map(len, ids))
            if trained:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vector))), pa.array(vector.astype(float)),
                                                  pa.array(np.full(len(vector), trained))], ["place", "value", "weight"])

        chosen = encoded.where(training_round(F.col("ids"), F.col("doc_id")) == turn).select("ids")
        copies = chosen.mapInArrow(run, "place long, value double, weight long").groupBy("place")
        rows = copies.agg((F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("value")).orderBy("place").toArrow()
        start = rows["value"].to_numpy() if rows.num_rows else start
    return start


def score_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Scores of every whole text, as log10 probabilities.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (of these, tokens that training has), ``train_tokens``,
    ``base_score`` (add-one word counts) and ``score`` (attention model).  A
    null or empty text is its end alone.  Repeated rows stay.  Without
    training documents every count is 0 and the model is uniform.
    """
    spark, definition = docs.sparkSession, read_definition(tokenizer_file)
    folder = f"{shared_folder(spark)}/farelight/scores-{uuid.uuid4().hex[:12]}"
    width, size = id_width(definition), vocabulary_size(definition)
    encode_texts(id_and_text(docs), definition, end_id).write.option("compression", "zstd").parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    training = encoded.where(~is_held_out(F.col("doc_id")))
    count_words_and_pairs(training, width, size, end_id).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    words = counts.where("not is_pair").select("key", "n")
    ends = training.count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, smoothing = total + ends, total + ends + distinct + (ends > 0) + 1
    frequent = words.where(common_counts(words, FREQUENT_WORDS)[0]).toArrow()
    order = np.argsort(frequent["key"].to_numpy())
    frequent_keys, frequent_counts = frequent["key"].to_numpy()[order], frequent["n"].to_numpy()[order]

    pairs = counts.where("is_pair").select("key", "n")
    ids = pairs.groupBy((F.col("key") % size).alias("id")).agg(F.sum("n").alias("n")).toArrow()
    id_counts = np.zeros(size, np.int64)
    id_counts[ids["id"].to_numpy()] = ids["n"].to_numpy()
    subwords = attention.Subwords.from_counts(id_counts)
    common = pairs.where(common_counts(pairs, FREQUENT_PAIRS)[0]).toArrow()
    order = np.argsort(common["key"].to_numpy())
    totals, distinct_pairs = count_groups(pairs, subwords)
    followers = attention.Followers.from_counts(subwords, common["key"].to_numpy()[order], common["n"].to_numpy()[order], totals, distinct_pairs)
    has_rarer = bool(distinct_pairs.sum() > common.num_rows)
    vector = train_attention(training, width, subwords, attention.flat(attention.initial(subwords, id_counts)), end_id)
    shared = spark.sparkContext.broadcast((subwords, followers, vector, frequent_keys, frequent_counts))

    def run(batches):
        known, after, parameters, keys, key_counts = shared.value
        weights, row = attention.shaped(parameters), TaskContext.get().partitionId() << 40
        for documents, part in slices(batches, 4_000_000):
            doc_ids = [document["doc_id"] for document in documents]
            id_lists = [np.frombuffer(document["ids"], width) for document in documents]
            rare_pairs = []
            scores = attention.log_probabilities(weights, known, after, id_lists, end_id, rare_pairs) / np.log(10)
            found, key_of, text_of = word_keys(part)
            at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            hit = keys[at] == found if len(keys) else np.zeros(len(found), bool)
            own = np.where(hit, np.log10(key_counts[at] + 1.0), 0) if len(keys) else np.zeros(len(found))
            total_of = lambda values: np.bincount(text_of, values, len(part))
            sizes, hits, logs = total_of(None) + 1, total_of(hit[key_of]).astype(np.int64), total_of(own[key_of])
            missed = ~hit[key_of]
            rare, times = np.unique(text_of[missed] * len(found) + key_of[missed], return_counts=True)
            rare_text, rare_key = np.divmod(rare, max(1, len(found)))
            rare_ends = pa.array(np.searchsorted(rare_text, np.arange(len(part) + 1)).astype(np.int32))
            rare_pairs = rare_pairs if has_rarer else [[]] * len(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(part))), pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(hits, pa.int64()),
                 pa.array(logs, pa.float64()), pa.ListArray.from_arrays(rare_ends, pa.array(found[rare_key])),
                 pa.ListArray.from_arrays(rare_ends, pa.array(times)),
                 pa.array(rare_pairs, pa.list_(pa.int64())), pa.array(scores)],
                ["row", "doc_id", "n_tokens", "hits", "logs", "rare", "times", "rare_pairs", "score"])
            row += len(part)

    documents = encoded.select(F.struct("doc_id", "ids").alias("document"), "text")
    columns = "row long, doc_id long, n_tokens long, hits long, logs double, rare array<long>, times array<long>, rare_pairs array<long>, score double"
    documents.mapInArrow(run, columns).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    rare = scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("key"), "times")))
    rare = rare.join(words, "key").groupBy("row").agg(F.sum("times").alias("rare_hits"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"))
    if has_rarer:
        gains = scored.select("row", F.explode("rare_pairs").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
        gains = gains.join(pair_gains(pairs, subwords, totals, followers.log_rest), "key").groupBy("row")
        gains = gains.agg((F.sum(F.col("times") * F.col("gain")) / float(np.log(10))).alias("gain"))
        scored = scored.join(gains, "row", "left").withColumn("score", F.col("score") + F.coalesce("gain", F.lit(0))).drop("gain")
    zero = lambda name: F.coalesce(name, F.lit(0))
    end = float(np.log10(ends + 1))
    return scored.drop("rare", "times", "rare_pairs").join(rare, "row", "left").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        (F.col("hits") + zero("rare_hits") + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + zero("rare_logs") + end - F.col("n_tokens") * float(np.log10(smoothing))).alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline and attention-model scores of every document."""
    return score_documents(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
