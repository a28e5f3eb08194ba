"""BPE encoding, token counts and packing against the tokenizer libraries, on odd and repeated texts."""

from __future__ import annotations

import hashlib
import os
import zlib
from array import array

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from farelight.llm.bpe import encode_documents, encoding_digests
from farelight.llm.packing import WordEncoder, hilbert_keys, lay_out, pack, piece_checksums
from farelight.llm.token_counts import count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
#: Made up for the test: odd spacing, special strings, several scripts, long runs.
TEXTS = [None, "", " ", "\n\n", "The cat. The cat, the hat!", "  two  spaces \t\n tab", "don't we'll 'S", "x" * 3000,
         "a<|endoftext|> b <|startoftext|>c", "<s> </s>", "ßé İΣ ΣΑΣ ﬁ 中文 😀 é", "\x1c!\x1c\x85\xa0　▁ x",
         "ab ab ab.. .,", "1,234.5 x86", "The cat. The cat, the hat!"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other", 1.0) for i, t in enumerate(TEXTS)] + [(None, "no id", "other", 2.0), (4, TEXTS[4], None, 3.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens double").repartition(3)


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(FOLDER, name))


def test_bpe_ids_equal_the_library(docs):
    tokenizer = library("byte_bpe_50k.json")
    rows = encode_documents(docs, os.path.join(FOLDER, "byte_bpe_50k.json")).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert row.ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_bpe_digests_cover_ids_and_decoded_text(docs):
    tokenizer = library("byte_bpe_50k.json")
    for row in encoding_digests(docs.where("doc_id is not null"), os.path.join(FOLDER, "byte_bpe_50k.json")).collect():
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(array("I", ids).tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_token_counts_equal_the_library_with_and_without_a_filled_cache(docs, workdir):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library_model = SentencePieceProcessor(model_file=path)
    expected = sorted((i if i is not None else -1, len((t or "").encode()), len(library_model.encode(t or "")))
                      for i, t in [*enumerate(TEXTS), (None, "no id"), (4, TEXTS[4])])
    for _ in range(2):
        rows = count_tokens(docs, path, workdir).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in rows) == expected
    stored = docs.sparkSession.read.option("recursiveFileLookup", "true").parquet(workdir)
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in [*TEXTS, "no id"]})


def test_packed_pieces_hold_every_id_once(docs):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = library("word_bpe_49k.json")
    rows = pack(docs, path, length=32).collect()
    sequences, documents = {}, {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, len(row.ids)))
        documents.setdefault(row.doc_id, []).append((row.start, row.ids, row.doc_tokens))
    for pieces in sequences.values():
        filled = 0
        for offset, size in sorted(pieces):
            assert offset == filled
            filled += size
        assert filled <= 32 and filled & (filled - 1) == 0
    for doc_id, pieces in documents.items():
        text = "no id" if doc_id is None else TEXTS[doc_id] or ""
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        copies = 2 if doc_id == 4 else 1
        held = [0] * len(ids)
        for start, part, total in pieces:
            assert total == len(ids) and part == ids[start:start + len(part)]
            for i in range(start, start + len(part)):
                held[i] += 1
        assert held == [copies] * len(ids)


def test_words_are_encoded_once_and_as_the_library_does(monkeypatch):
    # Made up for the test: letters that normalizing turns into a letter and a sign, and words apart by case or a full stop only.
    texts = ["\u0958\u0932\u092e \ufb2a\u05dc\u05d5\u05dd. Caf\u00e9 cafe\u0301", "The cat, the cat. THE CAT the", "", "\u0130x a\x1cb ,. the"] * 2
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    merged, merge = [], encoder._merge
    monkeypatch.setattr(encoder, "_merge", lambda word: merged.append(word) or merge(word))
    found = [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(texts, 1)]
    tokenizer = library("word_bpe_49k.json")
    assert found == [[*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts]
    assert len(merged) == len(set(merged)) and {"the", "cat"} <= set(merged)


def test_words_of_the_last_call_are_not_merged_again(monkeypatch):
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    first = encoder.encode(["The cat sat.", "a dog"], 1)
    merged, merge = [], encoder._merge
    monkeypatch.setattr(encoder, "_merge", lambda word: merged.append(word) or merge(word))
    assert encoder.encode(["a dog", "The cat sat.", "a new dog"], 1)[:2] == first[::-1]
    assert merged == ["new"]


def test_checksums_are_those_of_the_pieces(docs):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    expected = sorted((str(r.doc_id), r.start, zlib.crc32(array("I", r.ids).tobytes()), len(r.ids)) for r in pack(docs, path).collect())
    assert sorted((str(r.doc_id), r.start, r.ids_crc32, r.length) for r in piece_checksums(docs, path).collect()) == expected


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.indices((8, 8, 8)).reshape(3, -1).T
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_layout_of_no_documents_is_empty():
    assert list(lay_out([], 8)) == []


def test_empty_tables_give_empty_results(docs, workdir):
    none = docs.limit(0)
    assert encode_documents(none, os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0
    assert pack(none, os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0
    assert count_tokens(none, os.path.join(FOLDER, "piece_bpe_32k.model"), workdir).count() == 0
