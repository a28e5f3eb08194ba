"""Reading documents and walking their texts in bounded pieces inside tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, filterfalse

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelight.plans.tables import table_path

#: Unicode white space, as the tokenizers' split patterns mean it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED_CHUNK = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
_CHUNK = re.compile(f"[^{WHITE}]+")
#: Control characters that Python's str.split() takes for white space, but Unicode doesn't.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(table_path(folder, "documents"))


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, a null text as an empty one."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has such a column already."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def spaced_chunks(text: str) -> list[str]:
    """The text in pieces of white space and the word after it; joined, they are the text."""
    return _SPACED_CHUNK.findall(text)


def chunks(text: str) -> list[str]:
    """The text's runs of other characters than white space."""
    return _CHUNK.findall(text) if any(mark in text for mark in _SEPARATORS) else text.split()


def chunk_lists(texts: list[str]) -> pa.ListArray:
    """The ``chunks`` of each text; there may be an empty one at its start or end."""
    if any(mark in text for text in texts for mark in _SEPARATORS):
        return pa.array(map(chunks, texts), pa.list_(pa.string()))
    return pc.utf8_split_whitespace(pa.array(texts, pa.string()))


def slices(batches: Iterable[pa.RecordBatch], max_chars: int = 1_000_000) -> Iterator[tuple[list, list[str]]]:
    """(ids, texts) of whole rows, cut so that a slice's texts hold about ``max_chars`` characters."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= max_chars:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


class ChunkCache:
    """Values of distinct chunks of text, computed together for those not seen yet.

    It holds at most ``limit`` entries and ``most_chars`` characters of chunks,
    and twice as many while it drops those not used lately, so one Python
    worker's memory is bounded.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = 400_000, most_chars: int = 8_000_000):
        self._compute, self._limit, self._most_chars, self._chars = compute, limit, most_chars, 0
        self._recent: dict = {}
        self._older: dict = {}

    def values(self, lists: list[list]) -> list[list]:
        """For each list of chunks, the list of their values."""
        missing = set(filterfalse(self._recent.__contains__, chain.from_iterable(lists)))
        self._chars += sum(map(len, missing))
        if missing and (len(self._recent) + len(missing) > self._limit or self._chars > self._most_chars):
            self._older, self._recent, missing = self._recent, {}, set().union(*lists)
            self._chars = sum(map(len, missing))
        older = self._older
        self._recent.update((chunk, older[chunk]) for chunk in missing if chunk in older)
        new = [chunk for chunk in missing if chunk not in older]
        if new:
            self._recent.update(zip(new, self._compute(new)))
        get = self._recent.__getitem__
        return [list(map(get, chunk_list)) for chunk_list in lists]


_kept: dict = {}


def kept_in_worker(make: Callable, source):
    """``make(source)``, kept for later tasks of the same worker process until another value is asked for.

    Only one value is kept, so the caches of one stage are gone before those
    of the next fill.  The other stages call ``forget_kept``.
    """
    if (make, source) not in _kept:
        _kept.clear()
        _kept[make, source] = make(source)
    return _kept[make, source]


def forget_kept() -> None:
    """Drop what an earlier stage left in this worker process."""
    _kept.clear()
