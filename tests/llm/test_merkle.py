"""Merkle fingerprints of texts, edited copies and neighbours."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from farelight.llm import merkle

TEXTS = [None, "", "one line. Two.", "one line. Two.", "a\nb\nc\nd\ne\nf\ng\nh\ni", "é😀中" * 9, "x" * 30_000, "\n\n", "last. One! Here?"]


def test_edited_copies_and_equal_texts(spark):
    docs = spark.createDataFrame([(i * 10, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, size string").repartition(4)
    rows = {r.doc_id // 10: r for r in merkle.fingerprint_with_edits(docs).collect()}
    assert len(rows) == len(TEXTS)
    roots = {}
    for i, row in rows.items():
        text, following = TEXTS[i] or "", TEXTS[(i - 1) % len(TEXTS)] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        roots.setdefault(row.fingerprint, set()).add(text)
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert len(roots) == len({t or "" for t in TEXTS}) and all(len(same) == 1 for same in roots.values())
    assert rows[3].near_next == 1 and rows[4].near_edited > rows[4].near_next


def test_differing_branches_locate_the_edit(spark):
    lines = [f"line {i}" for i in range(40)]
    pair = spark.createDataFrame([("\n".join(lines), "\n".join([*lines[:20], "new", *lines[21:]]))], "a string, b string")
    trees = pair.select(merkle.merkle_tree(F.col("a")).alias("a"), merkle.merkle_tree(F.col("b")).alias("b"))
    found = trees.select(merkle.edited_paragraphs(F.col("a"), F.col("b")).alias("edits"), F.size("a.sections").alias("n")).first()
    assert found.edits == [hashlib.sha256(b"new").hexdigest()] and found.n > 3


def test_one_document_follows_itself_and_none_gives_none(spark):
    one = spark.createDataFrame([(5, "abc")], "doc_id long, text string")
    assert merkle.fingerprint_with_edits(one).first().edited_sha256 == hashlib.sha256(b"aba").hexdigest()
    assert merkle.fingerprint_with_edits(one.limit(0)).count() == 0


def test_texts_without_sentence_ends_are_alike_where_unchanged(spark):
    spaced = [" ".join(f"w{i}x{n}" for n in range(600)) for i in range(2)]
    unspaced = ["".join(chr(0x4E00 + 700 * i + n) for n in range(600)) for i in range(2, 4)]
    for texts in (spaced, unspaced):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        for row in merkle.fingerprint_with_edits(docs).collect():
            assert 0.5 < row.near_edited < 0.8 and row.near_next < 0.1


def test_marks_in_a_text_count(spark):
    texts = ["a b", "a \x1e1b", "a \x1eb", "a \x1e0b", "a\n\nb", "a\nb"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(merkle.merkle_tree(F.col("text")).root).distinct()
    assert rows.count() == len(texts)
