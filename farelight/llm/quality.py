"""Quality rules for documents: repetition and length, and perplexity bands for each language.

Spark counts the byte n-grams inside words over the whole corpus and works out
the modified Kneser-Ney probability of each.  Tasks look up the commonest ones
in sorted arrays; the rest are joined to the documents that hold them.  A
document far more surprising than others of its language is junk, one far less
surprising repeats itself; both are rejected.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelight.config import shared_folder
from farelight.llm.counts import common_counts
from farelight.llm.texts import ChunkCache, forget_kept, free_name, id_and_text, read_documents, slices

ORDER = 4
#: N-grams of each length that tasks hold in memory at most, the commonest ones.  Documents get the others by a join.
MODEL_SIZE = 2_000_000
#: How far from its language's median a document's log perplexity may lie, in median deviations: of documents as they
#: are, and of such deviations times the root of the word count, since short texts stray further by chance.
BAND_WIDTH, BAND_WIDTH_BY_LENGTH = 2.0, 4.0
#: Documents that a language needs for a band around its median, and for a band whose width is its own, not the corpus's.
LEAST_JUDGED, LEAST_DOCUMENTS = 10, 50
MIN_WORDS, MAX_REPEATED_SHARE = 50, 0.5
_SYMBOLS, _SPACES = "#*$%&|<>", " \t\n\x0b\x0c\r"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def word_ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each word, and the space that ends it, with the bytes before it; and how many belong to each word."""
    data = np.frombuffer(b"".join(b" " * (ORDER - 1) + word + b" " for word in words), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes + ORDER - 1)
    at = np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)
    keys = data[at]
    for back in range(1, ORDER):
        keys |= data[at - back] << np.uint64(8 * back)
    return keys, sizes


def discounts(rare: Iterable[int]) -> np.ndarray:
    """What n-grams that occur once, twice and more often give up, from how many occur 1, 2, 3 and 4 times."""
    once, twice, thrice, more = (max(1, n) for n in rare)
    share = once / (once + 2 * twice)
    steps = (1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * more / thrice)
    return np.clip(steps, 0.1, (0.9, 1.8, 2.7))


class KneserNey:
    """Modified Kneser-Ney model of byte n-grams in sorted arrays.

    ``levels`` has the keys and probabilities of n-grams of 1 to ``ORDER`` bytes.  Those of other n-grams follow from
    shorter ones and from what is left of their context.  ``complete`` says whether no n-gram of the corpus is missing.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], complete: bool = True):
        self.complete = complete
        self._levels: list[tuple[np.ndarray, ...]] = []
        for keys, known in levels:
            contexts, first = np.unique(keys >> np.uint64(8), return_index=True)
            if len(keys):
                left = 1 - np.add.reduceat(known, first)
                left /= 1 - np.add.reduceat(self.probabilities(keys, len(self._levels)), first)
            else:
                left = known
            self._levels.append((keys, known, contexts, left))

    @classmethod
    def of_ngrams(cls, keys: np.ndarray, counts: np.ndarray) -> KneserNey:
        """The model of all of a text's longest n-grams."""
        counted = [(keys, counts)]
        for order in range(ORDER - 1, 0, -1):
            counted.append(np.unique(counted[-1][0] & np.uint64((1 << 8 * order) - 1), return_counts=True))
        levels: list[tuple[np.ndarray, np.ndarray]] = []
        for keys, counts in reversed(counted):
            given_up = discounts((counts == n).sum() for n in (1, 2, 3, 4))[np.minimum(counts, 3) - 1]
            _, first, sizes = np.unique(keys >> np.uint64(8), return_index=True, return_counts=True)
            total, left = (np.repeat(np.add.reduceat(x, first), sizes) for x in (counts, given_up))
            levels.append((keys, (counts - given_up + left * cls(levels).probabilities(keys, len(levels))) / total))
        return cls(levels)

    def probabilities(self, ngrams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of the last byte of each n-gram after the ``order - 1`` bytes before it."""
        if order == 0:
            return np.full(len(ngrams), 1 / 256)
        keys, known, contexts, backoff = self._levels[order - 1]
        ngrams = ngrams & np.uint64((1 << 8 * order) - 1)
        if not len(keys):
            return self.probabilities(ngrams, order - 1)
        at = np.minimum(np.searchsorted(keys, ngrams), len(keys) - 1)
        result = known[at]
        unseen = np.flatnonzero(keys[at] != ngrams)
        if len(unseen):
            before = ngrams[unseen] >> np.uint64(8)
            at = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
            weight = np.where(contexts[at] == before, backoff[at], 1.0)
            result[unseen] = weight * self.probabilities(ngrams[unseen], order - 1)
        return result

    def word_scores(self, words: list[bytes]) -> Iterator[float]:
        """Natural log probability of each word; not a number if the model doesn't hold all of its n-grams."""
        keys, sizes = word_ngrams(words)
        logs = np.log(self.probabilities(keys))
        if not self.complete:
            logs[self._missing(keys)] = np.nan
        return iter(np.add.reduceat(logs, np.cumsum(sizes) - sizes).tolist())

    def held_part(self, words: list[bytes]) -> tuple[float, list[int]]:
        """Natural log probability of all n-grams in the words that the model holds, and the other ones."""
        keys, _ = word_ngrams(words)
        missing = self._missing(keys)
        return float(np.log(self.probabilities(keys[~missing])).sum()), keys[missing].tolist()

    def _missing(self, ngrams: np.ndarray) -> np.ndarray:
        return ~np.isin(ngrams, self._levels[-1][0])


def ngram_tables(docs: DataFrame) -> list[DataFrame]:
    """Every n-gram of 1 to ``ORDER`` bytes inside the words of ``docs``, a table for each length: ``ngram``, ``n`` and ``p``, its probability."""
    def run(batches):
        for _, texts in slices(batches, 4_000_000):
            words = Counter(word for text in texts for word in text.encode().split())
            if words:
                keys, sizes = word_ngrams(list(words))
                unique, at = np.unique(keys, return_inverse=True)
                counts = np.bincount(at, np.repeat(np.fromiter(words.values(), np.int64, len(words)), sizes))
                yield pa.RecordBatch.from_arrays([pa.array(unique.astype(np.int64)), pa.array(counts.astype(np.int64))],
                                                 ["ngram", "n"])

    spark = docs.sparkSession
    folder = f"{shared_folder(spark)}/farelight/ngrams-{uuid.uuid4().hex[:12]}"
    id_and_text(docs).mapInArrow(run, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counted = [spark.read.parquet(f"{folder}/counts")]
    for order in range(ORDER - 1, 0, -1):  # a shorter n-gram counts once for each byte that comes before it
        ngram = F.col("ngram").bitwiseAND(F.lit((1 << 8 * order) - 1)).alias("ngram")
        counted.append(counted[-1].groupBy(ngram).agg(F.count("*").alias("n")))
    tables: list[DataFrame] = []
    for order, ngrams in enumerate(reversed(counted), 1):
        rare = ngrams.agg(*(F.count_if(F.col("n") == n) for n in (1, 2, 3, 4))).first()
        once, twice, more = discounts(rare).tolist()
        given_up = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        if tables:
            shorter = tables[-1].select(F.col("ngram").alias("end"), F.col("p").alias("shorter"))
            ngrams = ngrams.join(shorter, F.col("ngram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1)) == F.col("end"))
        else:
            ngrams = ngrams.withColumn("shorter", F.lit(1 / 256))
        context = Window.partitionBy(F.shiftrightunsigned("ngram", 8))
        p = (F.col("n") - given_up + F.sum(given_up).over(context) * F.col("shorter")) / F.sum("n").over(context)
        ngrams.select("ngram", "n", p.alias("p")).write.parquet(f"{folder}/{order}")
        tables.append(spark.read.parquet(f"{folder}/{order}"))
    return tables


def held_model(tables: list[DataFrame]) -> KneserNey | None:
    """The model of the commonest n-grams of each length, as many as memory allows; none if there is no n-gram."""
    levels = []
    for ngrams in tables:
        common, sizes = common_counts(ngrams, MODEL_SIZE)
        held = ngrams.where(common).select("ngram", "p").toArrow()
        keys = held["ngram"].to_numpy().astype(np.uint64)
        order = np.argsort(keys)
        levels.append((keys[order], held["p"].to_numpy()[order]))
    return KneserNey(levels, len(keys) == sum(sizes.values())) if sizes else None


def train(docs: DataFrame) -> KneserNey | None:
    """The model of all words of ``docs``; none if they have no word."""
    return held_model(ngram_tables(docs))


class Examiner:
    """Statistics and log perplexity of texts."""

    def __init__(self, model: KneserNey | None):
        self._model, self._scores = model, ChunkCache(model.word_scores) if model else None

    def examine(self, texts: list[str]) -> list[tuple[int, int, int, int, int, float, int, list[int]]]:
        """The figures of ``EXAMINED`` of each text."""
        words = [text.encode().split() for text in texts]
        scores = self._scores.values(words) if self._scores else words
        rows = []
        for t, w, s in zip(texts, words, scores):
            size, (log, others) = sum(map(len, w)) + len(w), self._sum(w, s)
            rows.append((len(w), len(t) - sum(map(t.count, _SPACES)), sum(map(t.count, _SYMBOLS)), repeated_lines(t),
                         repeated_words(w), -log / size if w else 0.0, size, others))
        return rows

    def _sum(self, words: list[bytes], scores: list[float]) -> tuple[float, list[int]]:
        total = sum(scores)
        if not math.isnan(total):
            return total, []
        log, others = self._model.held_part([word for word, score in zip(words, scores) if math.isnan(score)])
        return log + sum(score for score in scores if not math.isnan(score)), others


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words which the text has twice or more."""
    if len(words) < 4:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(word, len(codes)) for word in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(codes) + ids[1:], return_inverse=True)[1]
    _, window, counts = np.unique(pairs[:-1] * len(codes) + ids[2:], return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[window] > 1)
    covered = np.zeros(len(words), bool)
    for after in range(3):
        covered[starts + after] = True
    return int(covered.sum())


#: ``size`` counts the n-grams of a text: the bytes of its words and the space that ends each.  ``others`` are those that
#: the model doesn't hold, each as often as it occurs; ``log_perplexity`` leaves them out.
EXAMINED = {**dict.fromkeys(STATISTICS, "long"), "log_perplexity": "double", "size": "long", "others": "array<long>"}


def examined(docs: DataFrame, model: KneserNey | None, name: str) -> DataFrame:
    """``docs`` with a struct column ``name`` of its texts' figures (``EXAMINED``); a null text counts as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(", ".join(map(" ".join, EXAMINED.items())))
    def examine(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forget_kept()
        examiner = Examiner(shared.value)
        for texts in batches:
            rows = []
            for start in range(0, len(texts), 500):
                rows += examiner.examine([text or "" for text in texts.iloc[start:start + 500]])
            yield pd.DataFrame(rows, columns=list(EXAMINED))

    return docs.withColumn(name, examine("text"))


def with_other_ngrams(rows: DataFrame, name: str, row: str, ngrams: DataFrame) -> DataFrame:
    """Stored ``rows`` of ``examined``, told apart by column ``row``, with the n-grams in their perplexity that the model doesn't hold."""
    folder = f"{shared_folder(rows.sparkSession)}/farelight/others-{uuid.uuid4().hex[:12]}"
    found = rows.select(F.col(row).alias("of"), F.explode(f"{name}.others").alias("ngram")).join(ngrams, "ngram")
    found.groupBy("of").agg(F.sum(-F.log("p")).alias("surprise")).write.parquet(folder)
    others = rows.sparkSession.read.parquet(folder)
    more = F.coalesce(others["surprise"] / rows[name]["size"], F.lit(0.0))
    whole = rows[name].withField("log_perplexity", rows[name]["log_perplexity"] + more)
    columns = [whole.alias(name) if column == name else rows[f"`{column}`"] for column in rows.columns]
    return rows.join(others, rows[row] == others["of"], "left").select(*columns)


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Whether a text is too short or mostly repeated."""
    return (n_words < MIN_WORDS) | (n_repeat_words > MAX_REPEATED_SHARE * n_words)


def perplexity_bands(figures: DataFrame) -> DataFrame:
    """``of``, a language, with the ``middle``, ``spread`` and ``spread_by_length`` of its log perplexity.

    ``figures`` has ``lang``, ``n_words`` and ``log_perplexity`` of the documents that pass the other rules.  The middle
    is always the language's own.  Where it has few documents, the spreads are those of all documents around their
    languages' middles; where it has next to none, it has no band.
    """
    spark = figures.sparkSession
    folder = f"{shared_folder(spark)}/farelight/bands-{uuid.uuid4().hex[:12]}"
    median = lambda column: F.percentile_approx(column, 0.5, 10_000)
    middles = figures.where("lang is not null").groupBy(F.col("lang").cast("string").alias("of"))
    middles = middles.agg(F.count("*").alias("n"), median("log_perplexity").alias("middle")).where(F.col("n") >= LEAST_JUDGED)
    # Read from files, the tables have a known size, by which Spark chooses how to join them.
    middles.write.parquet(f"{folder}/middles")
    away = figures.join(spark.read.parquet(f"{folder}/middles"), F.col("lang").cast("string") == F.col("of"))
    distance = F.abs(F.col("log_perplexity") - F.col("middle"))
    spreads = [median(distance).alias("spread"), median(distance * F.sqrt("n_words")).alias("spread_by_length")]
    own, shared = away.groupBy("of", "n", "middle").agg(*spreads), away.agg(F.struct(*spreads).alias("shared"))
    width = lambda name: F.when(F.col("n") >= LEAST_DOCUMENTS, F.col(name)).otherwise(F.col("shared")[name]).alias(name)
    own.crossJoin(F.broadcast(shared)).select("of", "middle", width("spread"), width("spread_by_length")).write.parquet(f"{folder}/bands")
    return spark.read.parquet(f"{folder}/bands")


def within_band(bands: DataFrame, n_words: Column, log_perplexity: Column) -> Column:
    """Whether a text's log perplexity lies in the band joined to it, for its length; without a band nothing speaks against it."""
    width = F.greatest(bands["spread"] * BAND_WIDTH, bands["spread_by_length"] * BAND_WIDTH_BY_LENGTH / F.sqrt(n_words))
    return F.coalesce(F.abs(log_perplexity - bands["middle"]) <= width, F.lit(True))


def _judged(docs: DataFrame, columns: list[str], name: str) -> tuple[DataFrame, Column]:
    """The ``columns`` of the documents with their figures in a struct column ``name``, each text read once, and whether they are kept."""
    table = f"{shared_folder(docs.sparkSession)}/farelight/quality-{uuid.uuid4().hex[:12]}"
    lang, row = free_name(docs, "judged_lang"), free_name(docs, "judged_row")
    ngrams = ngram_tables(docs)
    model = held_model(ngrams)
    marked = examined(docs.withColumn(lang, F.col("lang").cast("string")), model, name)
    marked.select(*(F.col(f"`{column}`") for column in columns), lang, F.monotonically_increasing_id().alias(row), name).write.parquet(table)
    stored = docs.sparkSession.read.parquet(table)
    if model and not model.complete:
        stored = with_other_ngrams(stored, name, row, ngrams[-1])
    figures = stored.select(F.col(lang).alias("lang"), f"{name}.*")
    bands = perplexity_bands(figures.where(~base_failed(F.col("n_words"), F.col("n_repeat_words"))))
    figure = stored[name]
    kept = ~base_failed(figure.n_words, figure.n_repeat_words) & within_band(bands, figure.n_words, figure.log_perplexity)
    return stored.join(bands, stored[lang] == bands["of"], "left"), kept


def judged(docs: DataFrame) -> DataFrame:
    """Figures and verdict of every document.

    Columns: ``doc_id``, ``lang``, those of ``STATISTICS``, ``log_perplexity``,
    ``base_failed`` and ``kept``.  A null or empty text has no word and fails.
    No perplexity is unusual for a text of unknown language.
    """
    found, kept = _judged(docs.select("doc_id", "lang", "text"), ["doc_id", "lang"], "examined")
    failed = base_failed(F.col("examined.n_words"), F.col("examined.n_repeat_words"))
    figures = [f"examined.{name}" for name in (*STATISTICS, "log_perplexity")]
    return found.select("doc_id", "lang", *figures, failed.alias("base_failed"), kept.alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose texts pass every rule, with all their columns."""
    found, kept = _judged(docs, docs.columns, free_name(docs, "examined"))
    return found.where(kept).select(*(F.col(f"`{name}`") for name in docs.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of every document, and whether it passes the rules and its language's perplexity band."""
    return judged(read_documents(spark, folder)).select("doc_id", *STATISTICS, "base_failed", "kept", "log_perplexity")
