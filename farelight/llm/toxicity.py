"""Toxicity of documents from a learned lexicon, misspellings included.

Terms that toxic documents use and others don't are learned from labels and
put into a trie.  Each distinct word of a text runs through the Levenshtein
automata of all terms at once, intersected with that trie: a state is the set
of trie nodes that the letters so far may stand for, with their edits, and
its successors are kept once found.  Where terms are found, the words and
quotation marks around them tell abuse from quotation, and a logistic
regression turns these figures into a score.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelight.llm.texts import ChunkCache, forget_kept, free_name, id_and_text, read_documents, slices
from farelight.plans.tables import table_path

#: Labelled documents that the lexicon and the regression are learned from at most.
TRAINING_DOCUMENTS = 20_000
#: Toxic documents that a term of the lexicon needs, by number and by share; so the sample bounds how many terms there are.
LEAST_TOXIC_DOCUMENTS, LEAST_TOXIC_SHARE = 4, 0.005
#: How many times likelier a term must be in toxic documents.
LEAST_RATIO = 20.0
#: Words on either side of a term that count as its context.
WINDOW = 10
_WORD = re.compile(r"[^\W\d_]+")
#: Words with only one or two digits or symbols between them, which may stand for letters of a single word.
_JOINED_WORDS = re.compile(r"[^\W\d_]+(?:(?:[^\w\s]|[\d_]){1,2}[^\W\d_]+)*")
_QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»"}


def allowed_edits(length: int) -> int:
    """Edits by which a word may differ from a term of ``length`` letters: none from short ones, which are near too many words.

    Two swapped letters are two edits.
    """
    return 0 if length < 5 else 1 if length < 9 else 2


class LexiconAutomaton:
    """Finds the fewest edits that turn a word into a term, if the term allows that many."""

    def __init__(self, terms: list[str], most_states: int = 50_000):
        self._children: list[dict[str, int]] = [{}]
        self._edits_left, self._term_edits = [0], {}
        for term in terms:
            node, allowed = 0, allowed_edits(len(term))
            for letter in ("", *term):
                if letter:
                    if letter not in self._children[node]:
                        self._children[node][letter] = len(self._children)
                        self._children.append({})
                        self._edits_left.append(0)
                    node = self._children[node][letter]
                self._edits_left[node] = max(self._edits_left[node], allowed)
            self._term_edits[node] = allowed
        self._most_states = most_states
        self._forget()

    def _forget(self) -> None:
        self._states: list[dict[int, int]] = []
        self._number: dict[frozenset, int] = {}
        self._next: dict[tuple[int, str], int] = {}
        self._start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """Number of the state of these nodes and of those below them that missing letters lead to."""
        waiting = list(nodes)
        while waiting:
            node = waiting.pop()
            for child in self._children[node].values():
                edits = nodes[node] + 1
                if edits <= self._edits_left[child] and edits < nodes.get(child, 9):
                    nodes[child] = edits
                    waiting.append(child)
        key = frozenset(nodes.items())
        if key not in self._number:
            self._number[key] = len(self._states)
            self._states.append(nodes)
        return self._number[key]

    def _step(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, edits in self._states[state].items():
            reached = [(node, edits + 1)]
            reached += [(child, edits + (below != letter)) for below, child in self._children[node].items()]
            for target, cost in reached:
                if cost <= self._edits_left[target] and cost < after.get(target, 9):
                    after[target] = cost
        return self._state(after)

    def edits(self, word: str) -> int | None:
        """Fewest edits from ``word`` to a term, or none if no term is near enough."""
        if len(self._states) > self._most_states:
            self._forget()
        state = self._start
        for letter in word:
            following = self._next.get((state, letter))
            if following is None:
                following = self._next[state, letter] = self._step(state, letter)
            state = following
            if not self._states[state]:
                return None
        found = [edits for node, edits in self._states[state].items() if edits <= self._term_edits.get(node, -1)]
        return min(found, default=None)


class TermFinder:
    """Figures of a text's terms: exact and misspelled ones, quoted ones, and how closely they stand."""

    def __init__(self, terms: list[str]):
        self._automaton = LexiconAutomaton(terms)
        self._found = ChunkCache(lambda chunks: map(self._words, chunks))

    def _kind(self, word: str) -> int:
        """1 for a term, 2 for a misspelled one, else 0."""
        edits = self._automaton.edits(word)
        return 0 if edits is None else 1 + (edits > 0)

    def _words(self, joined: str) -> tuple[tuple[int, int, int], ...]:
        """Kind, start and end of each of the joined words; none if no term is among them.

        Words that aren't terms may be one together with the marks between
        them.  Each mark is an edit, so no more than three words are.
        """
        if joined.isalpha():
            kind = self._kind(joined)
            return ((kind, 0, len(joined)),) if kind else ()
        alone = [(self._kind(match[0]), *match.span()) for match in _WORD.finditer(joined)]
        words, place = [], 0
        while place < len(alone):
            word, size = alone[place], 1
            while not word[0] and size < 3 and place + size < len(alone) and not alone[place + size][0]:
                start, end = alone[place][1], alone[place + size][2]
                size += 1
                if kind := self._kind(joined[start:end]):
                    word = kind, start, end
            words.append(word)
            place += size if word[0] else 1
        return tuple(words) if any(kind for kind, _, _ in words) else ()

    def figures(self, texts: list[str]) -> np.ndarray:
        lowered = [text.lower() for text in texts]
        rows = np.zeros((len(texts), 5))
        for row, text, found in zip(rows, lowered, self._found.values([_JOINED_WORDS.findall(text) for text in lowered])):
            if any(found):
                row[:] = self._of_text(text, found)
        return rows

    @staticmethod
    def _of_text(text: str, found: list[tuple[tuple[int, int, int], ...]]) -> list[float]:
        kinds, places, n_words, is_quoted = Counter(), [], 0, Quotations(text)
        for match, words in zip(_JOINED_WORDS.finditer(text), found):
            if not words:
                n_words += len(_WORD.findall(match[0]))
            for kind, start, end in words:
                if kind and is_quoted(match.start() + start, match.start() + end):
                    kinds[3] += 1
                elif kind:
                    kinds[kind] += 1
                    places.append(n_words)
                n_words += 1
        near = np.searchsorted(places, np.array(places) + WINDOW, "right") - np.arange(len(places)) if places else [0]
        rate = 1000 * len(places) / n_words
        return np.log1p([kinds[1], kinds[2], kinds[3], max(near) - 1 if places else 0, rate]).tolist()


class Quotations:
    """Tells which stretches of a text are quoted, after finding its marks and line breaks once."""

    def __init__(self, text: str):
        self._places = {mark: [m.start() for m in re.finditer(re.escape(mark), text)] for mark in {"\n", *_QUOTES, *_QUOTES.values()}}

    def _before(self, mark: str, at: int) -> int:
        """How many such marks lie before a place."""
        return bisect_left(self._places[mark], at)

    def __call__(self, start: int, end: int) -> bool:
        """Whether quotation marks open before and close after this stretch, in its own line."""
        breaks = self._places["\n"]
        first, after = self._before("\n", start), self._before("\n", end)
        line_start = breaks[first - 1] + 1 if first else 0
        line_end = breaks[after] if after < len(breaks) else float("inf")

        def last(mark: str) -> int:
            count = self._before(mark, start)
            return max(self._places[mark][count - 1], line_start - 1) if count else line_start - 1

        for opening, closing in _QUOTES.items():
            following = self._before(closing, end)
            if following < len(self._places[closing]) and self._places[closing][following] < line_end:
                if (self._before(opening, start) - self._before(opening, line_start)) % 2 == 1 if opening == closing else last(opening) > last(closing):
                    return True
        return False


@dataclass(frozen=True)
class ToxicityModel:
    """Terms of the lexicon, and weights of the figures with the intercept last."""

    terms: list[str]
    weights: np.ndarray

    def scorer(self):
        """A function from texts to scores between 0 and 1."""
        finder = TermFinder(self.terms)
        return lambda texts: 1 / (1 + np.exp(-(finder.figures(texts) @ self.weights[:-1] + self.weights[-1])))


def logistic_weights(figures: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, the intercept last and unpenalised."""
    inputs = np.column_stack([figures, np.ones(len(figures))])
    ridge = np.diag([penalty] * figures.shape[1] + [1e-6])
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (chance - labels) + ridge @ weights
        weights -= np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + ridge, slope)
    return weights


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document's label is kept from training: one fold by the CRC-32 of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == 0


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample of the labelled documents that aren't held out.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Without both kinds of
    label the lexicon is empty and every score is that of the commoner one.
    """
    spark = docs.sparkSession
    chosen = labels.where("toxic is not null and doc_id is not null").where(~is_held_out(F.col("doc_id")))
    chosen = chosen.groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = id_and_text(docs).join(F.broadcast(chosen.limit(TRAINING_DOCUMENTS)), "doc_id").select("toxic", "text")

    def words(batches):
        for toxic, texts in slices(batches, 4_000_000):
            seen = (Counter(), Counter())
            for label, text in zip(toxic, texts):
                seen[label].update(set(_WORD.findall(text.lower())))
            terms = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in seen)],
                                             ["term", "clean", "toxic"])

    documents = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    share = F.col("toxic") / max(1, documents.get(1, 0))
    often = (F.col("toxic") >= LEAST_TOXIC_DOCUMENTS) & (share >= LEAST_TOXIC_SHARE)
    ratio = share / ((F.col("clean") + 0.5) / max(1, documents.get(0, 0)))
    terms = (sample.mapInArrow(words, "term string, clean long, toxic long")
             .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(often & (ratio >= LEAST_RATIO))
             .orderBy(F.desc("toxic"), "term"))
    lexicon = [row.term for row in terms.collect()]
    shared = spark.sparkContext.broadcast(lexicon)

    def figures(batches):
        finder = TermFinder(shared.value)
        for toxic, texts in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(toxic, pa.int64()), pa.array(finder.figures(texts).tolist(), pa.list_(pa.float64()))],
                                             ["toxic", "figures"])

    rows = sample.mapInArrow(figures, "toxic long, figures array<double>").toArrow()
    inputs = np.array(rows["figures"].to_pylist(), float).reshape(-1, 5)
    return ToxicityModel(lexicon, logistic_weights(inputs, rows["toxic"].to_numpy()) if len(inputs) else np.array([0.0] * 5 + [-5.0]))


def with_scores(docs: DataFrame, model: ToxicityModel, name: str) -> DataFrame:
    """``docs`` with a column ``name``: the score of each whole text; a null text counts as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_kept()
        scorer = shared.value.scorer()
        for texts in batches:
            parts = [texts.iloc[i:i + 500] for i in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate([scorer([text or "" for text in part]) for part in parts] or [np.zeros(0)]))

    return docs.withColumn(name, score("text"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below one half, with all their columns."""
    name = free_name(docs, "toxicity")
    scored = with_scores(docs, train(docs, labels), name)
    return scored.where(F.col(name) < 0.5).drop(name)


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The ``labels`` table of a folder."""
    return spark.read.parquet(table_path(folder, "labels"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, whether it is called toxic, and whether its label was held out."""
    docs = read_documents(spark, folder)
    scored = with_scores(docs.select("doc_id", "text"), train(docs, read_labels(spark, folder)), "score")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
