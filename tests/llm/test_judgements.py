"""Quality, toxicity, secrets and URL verdicts on small tables, odd rows included."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelight.llm import quality, secrets, toxicity, url_rules
from farelight.llm.texts import read_documents

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
#: Made up for the test, like all texts and credentials below.
ODD = [None, "", " \n\t", "one", "a b c a b c a b c", "x" * 50_000, "same line\nsame line\n\nother\nsame line", "# $ | <>", "é 中文 😀"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en" if i % 2 else None, "own") for i, t in enumerate(ODD)] + [(1, "", "en", "own")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, examined string")


def brute_repeats(words: list[str]) -> int:
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_quality_figures_equal_plain_counts(spark, odd):
    rows = {(r.doc_id, r.n_words): r for r in quality.judged(odd).collect()}
    for doc_id, text in enumerate(ODD):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = rows[doc_id, len(words)]
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == brute_repeats(words)
        assert row.base_failed and not row.kept


def test_repeated_words_equal_brute_force():
    pick = random.Random(5)
    for _ in range(200):
        words = pick.choices("abc", k=pick.randrange(12))
        assert quality.repeated_words([w.encode() for w in words]) == brute_repeats(words)


def test_kneser_ney_probabilities_sum_to_one():
    keys, sizes = quality.word_ngrams([b"banana", b"bandana", b"nab"])
    model = quality.KneserNey.of_ngrams(*np.unique(keys, return_counts=True))
    assert sizes.tolist() == [7, 8, 4]
    for context in (b"ban", b"zzz", b"   ", b"ana"):
        after = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)], np.uint64)
        assert model.probabilities(after).sum() == pytest.approx(1)


def test_quality_keeps_prose_and_drops_junk(spark):
    docs = read_documents(spark, FOLDER)
    labels = toxicity.read_labels(spark, FOLDER)
    rows = quality.document_quality(spark, FOLDER).join(labels, "doc_id").where("not base_failed").collect()
    kept = {q: np.mean([r.kept for r in rows if r.quality == q]) for q in (0, 1)}
    assert kept[1] > 0.97 and kept[0] < 0.5
    good = quality.keep_good(docs)
    assert good.columns == docs.columns and 0.7 < good.count() / docs.count() < 0.95


@pytest.mark.parametrize("size", [12, 45])
def test_quality_judges_small_languages_by_their_own_median(spark, size):
    docs = read_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    labels = toxicity.read_labels(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    long = docs.where(F.size(F.split("text", r"\s+")) > 60).join(labels.where("quality = 1"), "doc_id", "left_semi")
    few = long.where("lang = 'de'").orderBy("doc_id").limit(size)
    unknown = long.where("lang = 'fr'").orderBy("doc_id").limit(20).withColumn("lang", F.lit(None).cast("string"))
    english = docs.where("lang = 'en'").orderBy("doc_id").limit(1000)
    rows = quality.judged(english.union(few).union(unknown)).where("not base_failed").collect()
    assert np.mean([r.kept for r in rows if r.lang == "de"]) > 0.85
    assert all(r.kept for r in rows if r.lang is None)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_automaton_equals_edit_distances():
    pick = random.Random(6)
    terms = ["".join(pick.choices("ab", k=n)) for n in (3, 4, 5, 6, 8, 9, 10, 12)]
    automaton = toxicity.LexiconAutomaton(terms, most_states=20)
    for _ in range(3000):
        word = "".join(pick.choices("abc", (4, 4, 1), k=pick.randrange(14)))
        near = [d for t in terms if (d := edit_distance(word, t)) <= toxicity.allowed_edits(len(t))]
        assert automaton.edits(word) == min(near, default=None), word


def test_long_terms_are_found_with_swapped_letters():
    automaton = toxicity.LexiconAutomaton(["worthless", "disgusting", "stupid"])
    # Misspelled for the test.
    assert [automaton.edits(word) for word in ("worhtless", "disgutsing", "wrthles", "stpuid")] == [2, 2, 2, None]


def test_terms_are_found_with_digits_and_symbols_for_letters():
    finder = toxicity.TermFinder(["idiot", "stupid", "clown", "worthless"])
    # Made up for the test: text, terms as they are, misspelled ones, quoted ones.
    cases = [("an id1ot", 0, 1, 0), ("st*pid", 0, 1, 0), ("you-cl0wn", 0, 1, 0), ("w0rthl3ss", 0, 1, 0), ("worth**ss", 0, 1, 0),
             ("idiot-clown,stupid", 3, 0, 0), ("a-worthless/thing", 1, 0, 0), ('said"cl_wn"twice', 0, 0, 1), ("id 1 ot a1b2c3 i.d.i.o.t", 0, 0, 0)]
    figures = np.expm1(finder.figures([text for text, *_ in cases]))
    assert figures[:, :3].round().astype(int).tolist() == [counts for _, *counts in cases]


def test_quotation_is_told_from_use():
    text = 'they wrote "what a clown" and left\nyou clown "fine"'
    places = [m.span() for m in re.finditer("clown", text)]
    assert [toxicity.Quotations(text)(*span) for span in places] == [True, False]


def test_toxicity_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = toxicity.document_toxicity(spark, folder).join(toxicity.read_labels(spark, folder), "doc_id").where("held_out").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted for r in rows if r.toxic == 1]) > 0.85
    assert np.mean([r.predicted for r in rows if r.toxic == 0]) < 0.01


def test_toxicity_without_labels_keeps_every_row(spark, odd):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(odd, none)
    assert kept.columns == odd.columns and kept.count() == odd.count()


KEY = "q7RZt0XnLw5VbY2kPd9C"
SECRETS = [
    (f'token = "{KEY}"', [("assign", 0, 29)]),
    ("ToKeN=short secret:abcdefghijkl", [("assign", 12, 31)]),
    ("token=secret:abcdefghijklmnop", [("novel", 13, 29)]),
    ("AKIA" + "Z" * 13, []),
    ("é AKIA" + "Z" * 14, [("access", 2, 20)]),
    ("0123456789abcde 0123456789abcdef!", [("hex", 16, 32)]),
    (f"client_private_key -> no\nprivate_key: {KEY} done", [("novel", 38, 58)]),
    ("private_key: private_key_private_key", []),
    (None, []), ("", []),
]


def test_secret_spans(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(SECRETS)], "doc_id long, text string, secrets string")
    rows = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert rows == {i: spans for i, (_, spans) in enumerate(SECRETS)}


def test_masking_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, f"a token={KEY} b", 30), (2, None, None), (3, "plain", 5)], "doc_id long, text string, n_chars int")
    masked = secrets.mask_secrets(docs)
    assert masked.schema == docs.schema
    assert {r.doc_id: (r.text, r.n_chars) for r in masked.collect()} == {1: ("a [secret] b", 12), 2: (None, None), 3: ("plain", 5)}


URLS = [
    ("http://Www.Example.ORG/es/1?q", "www.example.org", "/es/1", "example.org/es/", "block"),
    ("https://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("x://a.com/fr/#t", "a.com", "/fr/", "com/fr/", "allow"),
    ("x://com/de/?a=/b", "com", "/de/", "com/de/", "block"),
    ("x://org?a/b", "org", "", None, None), ("no scheme", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
    ("x://b.com/de/9", "b.com", "/de/9", "com/de/", "block"), ("x://b.net/de/9", "b.net", "/de/9", None, "block"),
    ("x://b.net/fr/9", "b.net", "/fr/9", None, "allow"), ("x://c.com/fr/9", "c.com", "/fr/9", "com/fr/", "allow"),
]


def test_url_rules_and_mined_verdicts(spark):
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    for row in url_rules.judge_urls(pages).collect():
        _, host, path, rule, verdict = URLS[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or verdict is None and row.verdict in ("allow", "block")


def best_verdict(tokens, labelled):
    """Verdict of the most reliable of all combinations of the tokens."""
    found = [(0, 0, None)]
    for size in range(1, len(tokens) + 1):
        for names in itertools.combinations(tokens, size):
            verdicts = Counter(verdict for own, verdict in labelled if own.issuperset(names))
            found += [(n / sum(verdicts.values()), n, verdict) for verdict, n in verdicts.items()
                      if n >= url_rules.MIN_SUPPORT * len(labelled) and n / sum(verdicts.values()) >= url_rules.MIN_CONFIDENCE]
    return max(found, key=lambda rule: (rule[0], rule[1], rule[2] == "block"))[2]


@pytest.mark.parametrize("at_once", [0, 2, 8])
def test_mined_verdicts_equal_those_of_all_combinations(spark, monkeypatch, at_once):
    monkeypatch.setattr(url_rules, "MOST_NAMES", at_once)
    monkeypatch.setattr(url_rules, "MIN_SUPPORT", 0.05)
    random = np.random.default_rng(at_once)
    names = np.array([".org", ".a", "/b", "/c", "/d", "/e"])
    draw = lambda: names[random.random(6) < [0.9, 0.5, 0.5, 0.4, 0.3, 0.1]].tolist()
    rows = [(draw(), str(random.choice(["allow", "block"]))) for _ in range(60)]
    rows += [(["/b", "/c", "/d", "/e"], "block")] * 5
    rules = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"))
    asked = [draw() for _ in range(40)]
    found = spark.createDataFrame(list(enumerate(asked)), "id long, tokens array<string>").coalesce(1)
    found = found.select("id", url_rules.mined_verdict(F.col("tokens"), rules).alias("verdict")).collect()
    labelled = [(set(tokens), verdict) for tokens, verdict in rows]
    assert {r.id: r.verdict for r in found} == {i: best_verdict(tokens, labelled) for i, tokens in enumerate(asked)}


def test_deep_shared_paths_are_mined_in_little_time(spark):
    folders = "/".join(f"part{i}" for i in range(30))
    urls = [f"x://a.com/de/{folders}/{i}" for i in range(200)] + [f"x://b.com/fr/part{i % 30}" for i in range(300)]
    urls += [f"x://c.net/{folders}", "x://c.net/fr/part3"]
    rows = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).where("page_id >= 500").collect()
    assert {r.page_id: r.verdict for r in rows} == {500: "block", 501: "allow"}


def test_empty_tables_give_empty_results(spark, odd):
    none = odd.limit(0)
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert quality.keep_good(none).count() == 0
    assert toxicity.drop_toxic(none, labels).count() == 0
    assert secrets.find_secrets(none).count() == 0
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_a_model_of_all_ngrams_from_spark_equals_one_from_the_text(spark, monkeypatch):
    words = "banana bandana nab ban ban élan vital Zürich".split() * 3 + ["band"]
    docs = spark.createDataFrame([(i, word) for i, word in enumerate(words)], "doc_id long, text string")
    keys, sizes = quality.word_ngrams([word.encode() for word in words])
    whole = quality.KneserNey.of_ngrams(*np.unique(keys, return_counts=True))
    unseen = quality.word_ngrams([b"bandit", b"xyz"])[0]
    for ngrams in (keys, unseen):
        assert np.allclose(quality.train(docs).probabilities(ngrams), whole.probabilities(ngrams))
    monkeypatch.setattr(quality, "MODEL_SIZE", 25)  # what the model can't hold must not take probability from the rest
    smaller = quality.train(docs)
    every_byte = np.arange(256, dtype=np.uint64) | np.uint64(int.from_bytes(b"ban", "big") << 8)
    assert np.isclose(whole.probabilities(every_byte).sum(), 1) and np.isclose(smaller.probabilities(every_byte).sum(), 1)


def test_ngrams_beyond_the_model_in_memory_change_no_figure(spark, monkeypatch):
    docs = read_documents(spark, FOLDER).where("doc_id % 4 = 0")
    docs = docs.union(docs.limit(3)).withColumn("judged_row", F.lit(1)).localCheckpoint()
    figures = lambda: sorted((r.doc_id, r.log_perplexity, r.kept) for r in quality.judged(docs).collect())
    whole = figures()
    for size in (2_000, 0):
        monkeypatch.setattr(quality, "MODEL_SIZE", size)
        few = figures()
        assert [(r[0], r[2]) for r in few] == [(r[0], r[2]) for r in whole]
        assert np.allclose([r[1] for r in few], [r[1] for r in whole], rtol=1e-9)
    assert sorted(r.doc_id for r in quality.keep_good(docs).collect()) == [r[0] for r in whole if r[2]]


def test_long_lines_and_names_take_no_longer_than_their_length_allows():
    meter = secrets.NoveltyMeter(b"key token")
    for text in ("key" * 300_000, "password_" * 100_000, "key = " * 100_000):
        secrets.secret_spans(text, meter)
    hidden = "name my_api_key_value: zX9qLw3vTk8RbN2m"  # made up for the test
    assert [span[1:] for span in secrets.secret_spans(hidden, meter)] == [(3, len(hidden))]
    line = 'he said "idiot" and idiot ' * 20_000
    quoted = toxicity.Quotations(line)
    assert [quoted(at, at + 5) for at in (9, 20)] == [True, False]
    assert sum(quoted(at, at + 5) for at in range(9, len(line), 26)) == 20_000
