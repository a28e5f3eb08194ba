"""Dropping of shared lines against a plain count."""

from __future__ import annotations

import hashlib
from collections import Counter

from farelight.llm import line_dedup


def plain_key(line: str) -> bytes:
    return line.encode().strip().lower()


def test_lines_of_many_documents_go_from_all_of_them(spark):
    texts = ["Menu \nöne\nOwn line", "\tMENU\nown", "menu\nmenu\nmenu", "Öne\nöne\n\n", None, "", "\n\n\n", "own\x0b\nmenu ", "öne", "ÖNE", " own"]
    texts += ["long " * 5_000 + "\nmenu\nlast"] * 2
    rows = [(None if i % 4 == 1 else i % 8, text, "x", "y") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, hash string")
    found_in = Counter(key for text in texts for key in {plain_key(line) for line in (text or "").split("\n")})
    expected = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not plain_key(line) or found_in[plain_key(line)] < 3]
        expected.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = [tuple(row) for row in line_dedup.drop_frequent_lines(docs, least_documents=3).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(dropped for *_, dropped in got)


def test_no_row_gives_none_and_hot_lines_are_dropped_as_others(spark, monkeypatch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_frequent_lines(docs).count() == 0
    many = spark.createDataFrame([(i, f"head\n{i % 3}\n{i}") for i in range(40)], "doc_id long, text string")
    every_hash_hot = {}
    for part in (0.0, 0.4, 1.0):
        monkeypatch.setattr(line_dedup, "HOT_SHARE", part)
        every_hash_hot[part] = sorted(map(tuple, line_dedup.drop_frequent_lines(many).collect()))
    assert every_hash_hot[0.0] == every_hash_hot[0.4] == every_hash_hot[1.0]
    assert every_hash_hot[0.0] == [(i, str(i) if i > 2 else "", 3, 2 if i > 2 else 3) for i in range(40)]


def test_report_has_the_digest_of_the_text_left(spark, workdir):
    spark.createDataFrame([(i, f"same\n{i}") for i in range(12)], "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    for row in line_dedup.document_line_dedup(spark, workdir).collect():
        assert tuple(row)[1:] == (2, 1, hashlib.sha256(str(row.doc_id).encode()).hexdigest())
