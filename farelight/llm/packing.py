"""Packing documents into training sequences along a space-filling curve.

Each document's token ids are hashed into a vector, projected to a few
dimensions and placed on a Hilbert curve, where near points get near keys.
Documents are range-sorted by that key and laid end to end, so a sequence
holds neighbours and is full.  Each partition packs its own stretch of the
curve; what is left at its end becomes sequences whose lengths are powers of
two, which need no padding.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelight.config import shared_folder
from farelight.llm.bpe import byte_letters
from farelight.llm.texts import chunk_lists, id_and_text, kept_in_worker, read_documents, slices

HASHED_DIMENSIONS, CURVE_DIMENSIONS, CURVE_BITS = 64, 3, 12
#: Characters of text that are encoded at once: the more, the fewer words are encoded again.
SLICE_CHARS = 16_000_000
_HASH = np.uint64(0x9E3779B97F4A7C15)


class Piece(NamedTuple):
    """A stretch of one document's ids at its place in a sequence."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int
    sequence: int
    offset: int


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of whole coordinates below ``2**bits``."""
    axes = [column.astype(np.int64) for column in points.T]
    for level in (1 << b for b in range(bits - 1, 0, -1)):
        for i, axis in enumerate(axes):
            turned = (axis & level) != 0
            swapped = np.where(turned, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] = np.where(turned, axes[0] ^ (level - 1), axes[0] ^ swapped)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for level in (1 << b for b in range(bits - 1, 0, -1)):
        flips = np.where(axes[-1] & level, flips ^ (level - 1), flips)
    keys = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ flips) >> bit & 1)
    return keys


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    return np.random.default_rng(7).normal(size=(HASHED_DIMENSIONS, CURVE_DIMENSIONS))


def curve_keys(id_lists: list[np.ndarray]) -> np.ndarray:
    """Hilbert key of each document's ids; like documents get near keys, equal ones the same."""
    vectors = np.zeros((len(id_lists), HASHED_DIMENSIONS))
    for vector, ids in zip(vectors, id_lists):
        slots = ids.astype(np.uint64) * _HASH >> np.uint64(58)
        vector += np.bincount(slots.astype(np.int64), minlength=HASHED_DIMENSIONS)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    shares = 1 / (1 + np.exp(-1.7 * (vectors @ _directions())))
    return hilbert_keys((shares * (1 << CURVE_BITS)).astype(np.int64), CURVE_BITS)


def read_definition(tokenizer_file: str) -> str:
    """A tokenizer's definition, from a file that the driver can read."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def id_width(definition: str) -> str:
    """Little-endian type that holds every id of a tokenizer."""
    return "<u2" if vocabulary_size(definition) <= 1 << 16 else "<u4"


@lru_cache(maxsize=2)
def vocabulary_size(definition: str) -> int:
    """Ids that a tokenizer may give."""
    return Tokenizer.from_str(definition).get_vocab_size()


def only_lowers_ascii(definition: str) -> bool:
    """Whether a tokenizer's normalizer is known to do no more to words of ASCII letters than lower-case them."""
    normalizer = json.loads(definition).get("normalizer") or {}
    steps = normalizer.get("normalizers", [normalizer])
    known = all(step.get("type") in ("NFC", "Lowercase") or step.get("pattern") == {"Regex": "\\s+"} for step in steps)
    return known and any(step.get("type") == "Lowercase" for step in steps)


class WordEncoder:
    """Packed token ids of texts, of type ``id_width``; each different chunk of the texts is encoded once.

    The tokenizer must split at white space before it merges, as word-level
    BPE does.  Words of letters, most of any text, go straight to its merges.
    The chunks of one call stay known for the next.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge, self._width = self._tokenizer.model.tokenize, np.dtype(id_width(definition))
        self._normalize = self._tokenizer.normalizer.normalize_str if self._tokenizer.normalizer else str
        self._lowers = only_lowers_ascii(definition)
        self._letter_of = {b: c for c, b in byte_letters().items() if b != 0x20} if '"ByteLevel"' in definition else None
        self._marks = self._library_ids(["", ".", ","])
        self._known, self._known_ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def encode(self, texts: list[str], end_id: int) -> list[bytes]:
        """The ids of each text, then ``end_id``."""
        lists, end = chunk_lists(texts), np.array([end_id], self._width).tobytes()
        found = lists.flatten().dictionary_encode()
        if not len(found):
            return [end] * len(texts)
        _, places, ids = self._ids_of(found.dictionary).take(found.indices).buffers()
        cuts = np.frombuffer(places, np.int32)[lists.offsets.to_numpy()].tolist()
        ids = memoryview(ids or b"")
        return [b"".join((ids[start:stop], end)) for start, stop in zip(cuts, cuts[1:])]

    def _ids_of(self, found: pa.StringArray) -> pa.BinaryArray:
        at = pc.index_in(found, value_set=self._known).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(at < 0)
        at[new] = len(self._known) + np.arange(len(new))
        ids = pa.concat_arrays([self._known_ids, self._chunk_ids(found.take(pa.array(new)))])
        self._known, self._known_ids = found, ids.take(pa.array(at))
        return self._known_ids

    def _chunk_ids(self, found: pa.StringArray) -> pa.BinaryArray:
        # A word of letters is one unit to the tokenizer, and so is a full stop or comma after it.
        mark = np.where(pc.ends_with(found, "."), 1, np.where(pc.ends_with(found, ","), 2, 0))
        stems = pc.if_else(pa.array(mark > 0), pc.utf8_slice_codeunits(found, 0, -1), found)
        letters = np.flatnonzero(pc.utf8_is_alpha(stems))
        stems = stems.take(pa.array(letters))
        plain = np.asarray(pc.string_is_ascii(stems), bool) & self._lowers
        letters = np.append(letters[plain], letters[~plain])
        spelled = self._normalize(" ".join(_strings(stems.filter(pa.array(~plain))))).split(" ")[:len(letters) - plain.sum()]
        spelled = pa.concat_arrays([pc.ascii_lower(stems.filter(pa.array(plain))), pa.array(spelled, pa.string())])
        # Some letters become a letter and a sign.
        still = pc.utf8_is_alpha(spelled)
        letters, spelled = letters[np.asarray(still, bool)], spelled.filter(still).dictionary_encode()
        others = np.setdiff1d(np.arange(len(found)), letters, assume_unique=True)
        ids = pc.binary_join_element_wise(self._word_ids(_strings(spelled.dictionary)).take(spelled.indices),
                                          self._marks.take(pa.array(mark[letters])), b"")
        ids = pa.concat_arrays([ids, self._library_ids(_strings(found.take(pa.array(others))))])
        return ids.take(pa.array(np.argsort(np.append(letters, others))))

    def _word_ids(self, words: list[str]) -> pa.BinaryArray:
        if self._letter_of:
            words = " ".join(words).encode().decode("latin-1").translate(self._letter_of).split(" ")[:len(words)]
        return self._packed([[token.id for token in self._merge(word)] for word in words])

    def _library_ids(self, texts: list[str]) -> pa.BinaryArray:
        return self._packed([encoded.ids for encoded in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _packed(self, id_lists: list[list[int]]) -> pa.BinaryArray:
        places = np.cumsum([0, *map(len, id_lists)]) * self._width.itemsize
        ids = np.fromiter(chain.from_iterable(id_lists), self._width)
        return pa.Array.from_buffers(pa.binary(), len(id_lists), [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(ids)])


def _strings(array: pa.StringArray) -> list[str]:
    return array.to_numpy(zero_copy_only=False).tolist()


def token_table(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id``, ``curve_key`` and packed ``ids`` of every whole text, each ended by ``end_id``; see ``WordEncoder``."""
    definition = read_definition(tokenizer_file)
    shared, width = docs.sparkSession.sparkContext.broadcast(definition), id_width(definition)

    def run(batches):
        encoder = kept_in_worker(WordEncoder, shared.value)
        for doc_ids, texts in slices(batches, SLICE_CHARS):
            ids = encoder.encode(texts, end_id)
            keys = curve_keys([np.frombuffer(x, width) for x in ids])
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(keys), pa.array(ids, pa.binary())],
                                             ["doc_id", "curve_key", "ids"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, curve_key long, ids binary")


def lay_out(documents: Iterable[tuple[int | None, np.ndarray]], length: int) -> Iterator[Piece]:
    """Cut documents, in their order, into sequences of ``length`` ids without a gap.

    The last ids, too few for a sequence, are cut into lengths that are powers of two.
    """
    waiting, filled, sequence = [], 0, 0
    for doc_id, ids in documents:
        start = 0
        while start < len(ids):
            part = ids[start:start + length - filled]
            waiting.append(Piece(doc_id, start, part, len(ids), sequence, filled))
            start, filled = start + len(part), filled + len(part)
            if filled == length:
                yield from waiting
                waiting, filled, sequence = [], 0, sequence + 1
    if not waiting:
        return
    room = size = 1 << filled.bit_length() - 1
    for piece in waiting:
        start, left = piece.start, piece.ids
        while len(left):
            part = left[:room]
            yield Piece(piece.doc_id, start, part, piece.doc_tokens, sequence, size - room)
            start, left, room, filled = start + len(part), left[len(part):], room - len(part), filled - len(part)
            if not room and filled:
                room = size = 1 << filled.bit_length() - 1
                sequence += 1


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document, with its ids and its place among the sequences.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece),
    ``ids`` (array of int), their number ``length`` and CRC-32 ``ids_crc32``
    (of unsigned 32-bit little-endian ids), ``doc_tokens``, ``sequence_id``
    and ``offset``.
    An empty or null text is its end id alone.  Repeated rows are packed as
    often as they occur.  The token table is written to the cluster's shared
    folder first, so texts are tokenized once and a lost task reads it again.
    """
    packed = _packed(docs, tokenizer_file, length, end_id, "ids array<int>, ids_crc32 long, length long",
                     lambda ids: ids.astype(np.int32), _checksum, len)
    return packed.select("doc_id", "start", "ids", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def piece_checksums(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """As ``pack``, without the ids."""
    packed = _packed(docs, tokenizer_file, length, end_id, "ids_crc32 long, length long", _checksum, len)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _packed(docs: DataFrame, tokenizer_file: str, length: int, end_id: int, fields: str, *values) -> DataFrame:
    spark = docs.sparkSession
    folder = f"{shared_folder(spark)}/farelight/tokens-{uuid.uuid4().hex[:12]}"
    token_table(docs, tokenizer_file, end_id).write.option("compression", "zstd").parquet(folder)
    width = id_width(read_definition(tokenizer_file))
    schema = f"doc_id long, start long, {fields}, doc_tokens long, sequence_id long, offset long"

    def rows(batches):
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], batch["ids"]):
                yield doc_id.as_py(), np.frombuffer(ids.as_buffer(), width)

    def run(batches):
        first = TaskContext.get().partitionId() << 40
        block = []
        for piece in lay_out(rows(batches), length):
            block.append((piece.doc_id, piece.start, *(value(piece.ids) for value in values), piece.doc_tokens,
                          first + piece.sequence, piece.offset))
            if len(block) == 4096:
                yield _batch(block, names)
                block = []
        if block:
            yield _batch(block, names)

    names = [field.split()[0] for field in schema.split(", ")]
    # Equal texts have equal keys: the hash of the id lets a range of them be split.
    order = ["curve_key", F.xxhash64("doc_id"), "doc_id"]
    return (spark.read.parquet(folder).repartitionByRange(*order).sortWithinPartitions(*order)
            .select("doc_id", "ids").mapInArrow(run, schema))


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = {"ids": pa.list_(pa.int32())}
    return pa.RecordBatch.from_arrays([pa.array(c, types.get(n, pa.int64())) for n, c in zip(names, zip(*rows))], names)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2,048 ids of the 49k word-level vocabulary, with checksums of the pieces."""
    return piece_checksums(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
