"""Runs of repeated words against a comparison at every distance."""

from __future__ import annotations

import random

from farelight.llm import runs


def plain_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end - start + period >= least:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def texts_with_runs(pick: random.Random) -> list[str]:
    """Texts of one-letter words: random, nested repeats, and long periods that hold short ones."""
    random_one = pick.choices("abc"[:pick.randrange(1, 4)], k=pick.randrange(600))
    nested = pick.choices("abcdefghijk", k=15)
    while len(nested) < 400:
        start = pick.randrange(len(nested))
        end = pick.randrange(start, len(nested)) + 1
        nested[end:end] = nested[start:end] * pick.randrange(1, 4)
    part = pick.choices("abc", k=pick.randrange(1, 9))
    half = part * pick.randrange(5, 40) + part[:pick.randrange(len(part))]
    golden, last = "ab", "a"
    while len(golden) < 500:
        golden, last = golden + last, golden
    return [" ".join(text) for text in (random_one, nested[:700], (half * 3)[pick.randrange(9):][:700], golden)]


def test_every_run_is_found_whatever_texts_lie_beside_it():
    pick = random.Random(5)
    for _ in range(60):
        texts = texts_with_runs(pick)
        for text, (words, found) in zip(texts, runs.find_runs(texts)):
            assert b" ".join(words).decode() == text
            assert found == plain_runs(text.split()), text


def test_long_texts_take_no_longer_than_their_length_allows():
    twice = "a b " * 60_000
    (_, all_same), (_, switched), (_, long_period) = runs.find_runs(["a " * 200_000, twice + "a " + twice, (" ".join(map(str, range(30_011))) + " ") * 5])
    assert all_same == [(0, 200_000, 1)]
    assert switched[0] == (0, 120_001, 2) and (0, 240_001 - 1, 120_001) not in switched and len(switched) > 50_000
    assert long_period == [(0, 5 * 30_011, 30_011)]


def test_documents_keep_one_period_of_each_run(spark):
    loop = "Start " + "no way out " * 6 + "END"
    texts = [loop, None, "", " \n", "a b c", loop, "é " * 12]
    docs = spark.createDataFrame([(None if i == 5 else i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {row.doc_id: row for row in runs.collapse_runs(docs).collect()}
    assert len(rows) == len(texts)
    assert rows[0].text == rows[None].text == "Start no way out END" and list(map(tuple, rows[0].runs)) == [(1, 18, 3)]
    assert [(rows[i].text, rows[i].n_words, rows[i].runs) for i in (1, 2, 3, 4)] == [("", 0, []), ("", 0, []), ("", 0, []), ("a b c", 3, [])]
    assert rows[6].text == "é"
    report = {row.doc_id: row for row in runs.run_report(docs).collect()}
    assert tuple(report[0])[1:6] == (1, 1, 18, 3, 6000) and tuple(report[1])[1:6] == (0, None, None, None, None)
    assert runs.collapse_runs(docs.limit(0)).count() == 0
