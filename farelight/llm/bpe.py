"""Byte-level BPE encoding and decoding, each shared prefix of the words encoded once.

The encoding of a prefix ends in one certain token, and the tokens before it
are the encoding of the rest.  So a word's encoding follows from one *last
token* for each of its prefixes.  Distinct words go into a trie, and a
depth-first walk finds the last token of every node from those above it:
words that share a prefix share the work.

A token may follow another if merging their joined bytes gives back the two.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from farelight.llm.texts import WHITE, ChunkCache, id_and_text, read_documents, slices, spaced_chunks

#: How byte-level BPE cuts a text into words before it merges.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+"
                      rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
_WORD_END = -1


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, and that byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TrieEncoder:
    """Encodes words with a vocabulary's merges by walking a trie of them."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self._id_of = vocabulary
        self._bytes_of = {i: b for b, i in vocabulary.items()}
        self._rank = {pair: rank for rank, pair in enumerate(merges)}
        self._longest = max(map(len, vocabulary))
        self._may_follow: dict[tuple[int | None, int], bool] = {}

    def merged(self, data: bytes) -> list[bytes]:
        """The parts left when the lowest-ranked pair, leftmost first, is merged until none is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self._rank.get(pair, len(self._rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self._rank):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _follows(self, left: int | None, right: int) -> bool:
        known = self._may_follow.get((left, right))
        if known is None:
            pair = [self._bytes_of[t] for t in (left, right) if t is not None]
            known = self._may_follow[left, right] = self.merged(b"".join(pair)) == pair
        return known

    def _last_token(self, path: bytes, last: list[int | None]) -> int:
        """The token that the encoding of ``path`` ends in; ``last`` holds those of its proper prefixes."""
        id_of, may_follow = self._id_of.get, self._may_follow.get
        for start in range(max(0, len(path) - self._longest), len(path)):
            token = id_of(path[start:])
            if token is not None:
                allowed = may_follow((last[start], token))
                if allowed or allowed is None and self._follows(last[start], token):
                    return token
        raise ValueError(f"the vocabulary lacks the byte {path[-1]:#x}")

    def encode(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """The token ids of each distinct word."""
        root: dict = {}
        for word in words:
            node = root
            for byte in word:
                below = node.get(byte)
                if below is None:
                    below = node[byte] = {}
                node = below
            node[_WORD_END] = {}
        found, last = {}, [None]
        waiting = [(bytes((byte,)), node) for byte, node in root.items() if byte != _WORD_END]
        while waiting:
            path, node = waiting.pop()
            del last[len(path):]
            last.append(self._last_token(path, last))
            for byte, below in node.items():
                if byte == _WORD_END:
                    found[path] = self._ids(last)
                else:
                    waiting.append((path + bytes((byte,)), below))
        return found

    def _ids(self, last: list[int | None]) -> list[int]:
        ids, end = [], len(last) - 1
        while end:
            ids.append(last[end])
            end -= len(self._bytes_of[last[end]])
        return ids[::-1]


class ByteTokenizer:
    """Texts to token ids and back, as a byte-level tokenizer file defines them."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        vocabulary = {raw(token): i for token, i in model["model"]["vocab"].items()}
        self._special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self._bytes_of = {i: b for b, i in vocabulary.items()} | {i: t.encode() for t, i in self._special.items()}
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        self._trie = TrieEncoder(vocabulary, [(raw(a), raw(b)) for a, b in pairs])
        self._words = ChunkCache(self._word_ids)
        self._chunks = ChunkCache(self._chunk_ids)

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        data = [word.encode() for word in words]
        ids = self._trie.encode(data)
        return (array("I", ids[word]).tobytes() for word in data)

    def _chunk_ids(self, chunk_list: list[str]) -> Iterator[bytes]:
        return map(b"".join, self._words.values([WORDS.findall(chunk) for chunk in chunk_list]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as unsigned 32-bit integers in memory order."""
        parts = [self._cut.split(t) if self._cut else [t] for t in texts]
        plain = self._chunks.values([spaced_chunks(p) for part in parts for p in part[::2]])
        values = iter(plain)
        encoded = []
        for part in parts:
            ids = [b"".join(next(values))]
            for special in part[1::2]:
                ids += [array("I", [self._special[special]]).tobytes(), b"".join(next(values))]
            encoded.append(b"".join(ids))
        return encoded

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self._bytes_of.__getitem__, array("I", ids))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> ByteTokenizer:
    return ByteTokenizer(definition)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text.

    ``tokenizer_file`` is a byte-level BPE definition that the driver can
    read.  Special tokens inside a text are recognised; none is added.  An
    empty or null text has no ids; repeated rows stay, each with its ids.
    """
    shared = _shared(docs.sparkSession, tokenizer_file)

    def run(batches):
        tokenizer = _tokenizer(shared.value)
        for doc_ids, texts in slices(batches):
            ids = [array("I", x).tolist() for x in tokenizer.encode(texts)]
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(ids, pa.list_(pa.int32()))],
                                             ["doc_id", "ids"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>")


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """For each text its number of tokens and digests of its ids and of the text that they decode to.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8.  Two corpora or tokenizers
    can be compared by these without moving the ids.
    """
    shared = _shared(docs.sparkSession, tokenizer_file)

    def run(batches):
        tokenizer = _tokenizer(shared.value)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        for doc_ids, texts in slices(batches):
            ids = tokenizer.encode(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(map(digest, ids), pa.string()),
                 pa.array((digest(tokenizer.decode(x).encode()) for x in ids), pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _shared(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of encoding and decoding every document with the 50k byte-level vocabulary."""
    return encoding_digests(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
