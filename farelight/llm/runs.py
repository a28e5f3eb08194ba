"""Runs of words that repeat with a period, as broken generators and scrapers leave them.

A run is a stretch of at least two periods that can't be extended.  Short
periods are found by comparing the words with themselves, shifted.  Longer
ones come from a string synchronising set at each dyadic scale: positions
chosen by the least hash of a window, so that equal surroundings choose alike.
Two such positions with equal contexts propose their distance as a period.
Where everything around is itself highly periodic no position is chosen; there
two neighbouring runs of the same short period give the longer ones.  Every
proposal is checked word by word, so a clash of hashes can't change a result.

The sets are those of S. Kempa and T. Kociumaka, String synchronizing sets (2019).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelight.llm.texts import id_and_text, slices

LEAST_WORDS = 12
#: The smallest scale; periods of less than three times this are found by shifting.
FIRST_SCALE = 16
_NONE = np.uint64(2**64 - 1)
_SCHEMA = "doc_id long, text string, n_words long, runs array<struct<start: long, length: long, period: long>>"


def _stretches(same: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of at least ``least`` true values."""
    places = np.flatnonzero(same)
    breaks = np.flatnonzero(np.diff(places) > 1)
    starts, ends = np.r_[0, breaks + 1], np.r_[breaks + 1, len(places)]
    long = ends - starts >= least
    return zip(places[starts[long]].tolist(), (places[ends[long] - 1] + 1).tolist())


def _equal_length(one: np.ndarray, other: np.ndarray) -> int:
    """How many values from the start on are equal."""
    start, step = 0, 32
    while start < len(one):
        differs = one[start:start + step] != other[start:start + step]
        if differs.any():
            return start + int(differs.argmax())
        start, step = start + step, step * 4
    return len(one)


def _find(words: np.ndarray, part: np.ndarray) -> int:
    """Where ``part`` first lies in ``words``; -1 if nowhere."""
    text, wanted, size = words.tobytes(), part.tobytes(), words.itemsize
    at = text.find(wanted)
    while at > 0 and at % size:
        at = text.find(wanted, at + 1)
    return at // size if at >= 0 else -1


def _joined(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of stretches of twice ``size`` words from those of ``size`` words."""
    mixed = hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + (hashes[size:] ^ np.uint64(0xD6E8FEB86659FD93))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


class RunFinder:
    """Finds the runs of a sequence of word numbers, from short periods to long ones."""

    def __init__(self, words: np.ndarray, least: int = LEAST_WORDS):
        self._words, self._least = words, least
        self._by_period: dict[int, list[tuple[int, int]]] = defaultdict(list)
        #: The smallest period of each run, by start and end.
        self.periods: dict[tuple[int, int], int] = {}

    def find(self, longest: int) -> list[tuple[int, int, int]]:
        """Start, length and smallest period of every run, in this order, if no run exceeds ``longest`` words."""
        for period in range(1, min(3 * FIRST_SCALE, longest // 2 + 1)):
            same = self._words[period:] == self._words[:-period]
            for start, end in _stretches(same, max(self._least - period, period)):
                self._add(start, end + period, period)
        scale, hashes = 1, self._words.astype(np.uint64)
        while 6 * scale <= longest:
            contexts = _joined(hashes, scale)
            if scale >= FIRST_SCALE:
                self._from_neighbours(scale)
                self._from_chosen(scale, hashes, contexts)
            scale, hashes = 2 * scale, contexts
        return sorted((start, end - start, period) for (start, end), period in self.periods.items())

    def _add(self, start: int, end: int, period: int) -> None:
        """Keep a run, unless it is known, by this period or a part of it."""
        if end - start >= max(self._least, 2 * period) and (start, end) not in self.periods:
            self.periods[start, end] = period
            self._by_period[period].append((start, end))

    def _extended(self, at: int, period: int) -> tuple[int, int]:
        """Start and end of the longest stretch around ``at`` that repeats every ``period`` words."""
        words = self._words
        right = at + _equal_length(words[at:len(words) - period], words[at + period:])
        left = at - _equal_length(words[:at][::-1], words[period:at + period][::-1])
        return left, right + period

    def _from_chosen(self, scale: int, hashes: np.ndarray, contexts: np.ndarray) -> None:
        """Runs with periods from 3 to 6 times ``scale``, proposed by chosen positions with equal contexts."""
        hashes = np.where(self._highly_periodic(scale, len(hashes)), _NONE, hashes)
        least, size = hashes, 1
        while size < scale:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        least = np.minimum(least[:-1], least[1:])
        chosen = np.flatnonzero((least != _NONE) & ((hashes[:len(least)] == least) | (hashes[scale:] == least)))
        keys = contexts[chosen]
        order = np.argsort(keys, kind="stable")
        keys, chosen = keys[order], chosen[order]
        proposed = []
        for ahead in range(1, len(chosen)):
            distance = chosen[ahead:] - chosen[:-ahead]
            near = (keys[ahead:] == keys[:-ahead]) & (distance < 6 * scale)
            if not near.any():
                break
            near &= distance >= 3 * scale
            proposed += zip(distance[near].tolist(), chosen[:-ahead][near].tolist())
        known = (0, 0)  # the last period, and where its last stretch ends
        for period, at in sorted(proposed):
            if period != known[0] or at + period >= known[1]:
                start, end = self._extended(at, period)
                self._add(start, end, period)
                known = period, end

    def _highly_periodic(self, scale: int, positions: int) -> np.ndarray:
        """Where ``scale`` words start that repeat with a period of at most a third of it."""
        change = np.zeros(positions + 1, np.int32)
        for period in range(1, scale // 3 + 1):
            for start, end in self._by_period.get(period, ()):
                if end - start >= scale:
                    change[start] += 1
                    change[end - scale + 1] -= 1
        return np.cumsum(change[:-1]) > 0

    def _from_neighbours(self, scale: int) -> None:
        """Runs with periods from 3 to 6 times ``scale`` whose two halves each repeat with the same short period."""
        words = self._words
        for short in range(1, scale // 3 + 1):
            regions = sorted(self._by_period.get(short, ()))
            for (start, end), (next_start, next_end) in zip(regions, regions[1:]):
                most = min(end - start, next_end - next_start, 6 * scale - 1)
                if next_start > end or most < 3 * scale:
                    continue
                shift = _find(words[next_start:next_start + 2 * short - 1], words[end - short:end])
                if shift < 0:
                    continue
                # Periods that bring the words of the first region onto the same ones of the second.
                rest = (next_start + shift - end) % short
                for period in range(3 * scale + (rest - 3 * scale) % short, most + 1, short):
                    left, right = max(start, next_start - period), min(end, next_end - period)
                    if right - left < period:
                        continue
                    if start == next_start - period or end == next_end - period:
                        left, right = self._extended(left, period)
                        self._add(left, right, period)
                    else:
                        self._add(left, right + period, period)


def find_runs(texts: list[str], least: int = LEAST_WORDS) -> Iterator[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """For each text its words and its runs: start, length and period, in this order."""
    number: dict = defaultdict(count().__next__)
    words = [text.encode().split() for text in texts]
    # A number of its own ends each text, so that no run crosses the border.
    numbers = np.fromiter((n for place, text in enumerate(words) for n in (*map(number.__getitem__, text), number[place])),
                          np.int64, sum(map(len, words)) + len(words))
    found = RunFinder(numbers, least).find(max(map(len, words), default=0))
    first = after = 0
    for text in words:
        last = after
        while last < len(found) and found[last][0] < first + len(text):
            last += 1
        yield text, [(start - first, length, period) for start, length, period in found[after:last]]
        first, after = first + len(text) + 1, last


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words with one period left of each run, joined by spaces."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    kept = (np.cumsum(change[:-1]) == 0).tolist()
    return b" ".join(word for word, keep in zip(words, kept) if keep).decode()


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``text`` with one period left of each run, ``n_words`` before that and the ``runs`` found.

    A run has ``least`` words or more and two periods or more; ``start`` counts
    words from 0.  Words end at ASCII white space, and one space joins those
    left.  Each row of ``docs`` gives one; a null text counts as an empty one,
    which has no words and no runs.
    """
    def run(batches):
        for doc_ids, texts in slices(batches):
            rows = [(without_repeats(words, runs) if runs else b" ".join(words).decode(), len(words),
                     [dict(zip(("start", "length", "period"), found)) for found in runs]) for words, runs in find_runs(texts, least)]
            columns = zip((pa.string(), pa.int64(), pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))), zip(*rows))
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), *(pa.array(values, kind) for kind, values in columns)],
                                             ["doc_id", "text", "n_words", "runs"])

    return id_and_text(docs).mapInArrow(run, _SCHEMA)


def run_report(docs: DataFrame) -> DataFrame:
    """The number of runs of each document, the longest one, and digests of all of them and of the text without repeats.

    Of equally long runs the first counts, then the one with the smallest period.
    """
    longest = F.array_min(F.transform("runs", lambda run: F.struct((-run.length).alias("less"), run.start.alias("start"), run.period.alias("period"))))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))), "")
    return collapse_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                                      F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "longest.start", (-F.col("longest.less")).alias("length"), "longest.period",
        F.expr("1000 * -longest.less div longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
