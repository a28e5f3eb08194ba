"""Language-model scores against plain counts, numerical slopes and probabilities that sum to one."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from farelight.llm import attention, scoring

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def small():
    counts = np.arange(40) ** 2
    subwords = attention.Subwords.from_counts(counts)
    return subwords, attention.initial(subwords, counts)


def followers(subwords, pairs):
    """Counts of pairs of the 40 ids."""
    keys = np.array(sorted(a * 40 + b for a, b in pairs), np.int64)
    return attention.Followers.from_counts(subwords, keys, np.array([pairs[divmod(int(k), 40)] for k in keys], np.int64))


@pytest.mark.parametrize("pairs", [{}, {(39, 3): 2, (39, 38): 5, (39, 39): 1, (5, 39): 7}])
def test_next_ids_have_probabilities_that_sum_to_one(small, pairs):
    subwords, weights = small
    known = followers(subwords, pairs)
    before = [3, 5, 5, 39]
    texts = [np.array([*before, following]) for following in range(40)]
    whole = attention.log_probabilities(weights, subwords, known, texts, 1)
    start = attention.log_probabilities(weights, subwords, known, [np.array(before)], 1)
    assert np.exp(whole - start).sum() == pytest.approx(1, abs=1e-4)


def test_every_id_is_scored_once(small):
    subwords, _ = small
    sizes = [1, attention.CONTEXT, attention.WINDOW, attention.WINDOW + 1, 200]
    _, _, used, owner = attention.windows(subwords, [np.arange(n) % 40 for n in sizes], 1)
    assert np.bincount(owner, used.sum(axis=1)).tolist() == sizes


def test_joined_steps_equal_the_forward_pass(small):
    subwords, weights = small
    inputs, classes, _, _ = attention.windows(subwords, [np.arange(70) * 7 % 40], 1)
    expected = np.take_along_axis(attention._forward(weights, inputs)[-1], classes[..., None], 2)[..., 0]
    assert attention.class_scores(weights, inputs, classes) == pytest.approx(expected, abs=1e-4)


def test_the_forward_pass_is_causal_attention(small):
    subwords, w = small
    inputs, _, _, _ = attention.windows(subwords, [np.arange(70) * 7 % 40], 1)
    for window, found in zip(inputs, attention._forward(w, inputs)[-1]):
        x = w["embed"][window] + w["place"]
        query, key, value = x @ w["query"], x @ w["key"], x @ w["value"]
        for at in range(attention.WINDOW):
            share = np.exp(key[:at + 1] @ query[at] / math.sqrt(attention.WIDTH))
            logits = (x[at] + share @ value[:at + 1] / share.sum() @ w["mix"]) @ w["out"] + w["bias"]
            assert found[at] == pytest.approx(logits - np.log(np.exp(logits).sum()), abs=1e-4)


def test_different_words_are_hashed_once():
    keys, key_of, text_of = scoring.word_keys([" The the\tTHE \n", "", "É é the\x1cx\u00a0y", "the é"])
    assert len(keys) == len(set(keys.tolist())) == 4
    assert key_of.tolist() == [0, 0, 0, 1, 2, 3, 0, 2] and text_of.tolist() == [0, 0, 0, 2, 2, 2, 3, 3]


def test_slopes_equal_differences(small):
    subwords, weights = small
    inputs, classes, used, _ = attention.windows(subwords, [np.arange(70) * 7 % 40], 1)
    slopes = attention.gradients(weights, inputs, classes, used)
    exact = {name: value.astype(np.float64) for name, value in weights.items()}

    def loss(w):
        chance = np.take_along_axis(attention._forward(w, inputs)[-1], classes[..., None], 2)[..., 0]
        return -(chance * used).sum() / used.sum()

    for name, at in (("query", (2, 3)), ("key", (1, 4)), ("value", (0, 5)), ("mix", (3, 3)), ("out", (2, 1)), ("bias", (4,)),
                     ("place", (9, 2)), ("embed", (int(inputs[0, 5]), 1))):
        shifted = [{**exact, name: exact[name].copy()} for _ in range(2)]
        shifted[0][name][at] += 1e-4
        shifted[1][name][at] -= 1e-4
        assert slopes[name][at] == pytest.approx((loss(shifted[0]) - loss(shifted[1])) / 2e-4, rel=0.02, abs=1e-6), name


def test_training_learns_an_order(small):
    subwords, weights = small
    texts = [np.tile([30, 38, 35, 39], 100)] * 400
    trained = attention.shaped(attention.train_on(attention.flat(weights), subwords, texts, 1))
    before, after = (attention.log_probabilities(w, subwords, followers(subwords, {}), texts[:1], 1)[0] for w in (weights, trained))
    assert after > before / 2


def test_every_document_trains_the_model_once(spark, monkeypatch):
    def count(vector, known, id_lists, end_id):
        return vector + np.bincount([ids[0] for ids in id_lists], minlength=len(vector))

    monkeypatch.setattr(scoring, "attention", SimpleNamespace(train_on=count))
    rows = [(i if i % 3 else None, "", np.array([i, 7], "<u2").tobytes()) for i in range(100)]
    encoded = spark.createDataFrame(rows, "doc_id long, text string, ids binary").coalesce(1)
    assert scoring.train_attention(encoded, "<u2", None, np.zeros(100), 1).tolist() == [1] * 100


def test_baseline_equals_plain_counts_with_rare_words_joined(spark, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT_WORDS", 2)
    texts = [None, "", "A b a", "b C d", "É é a a a", "new\nwords a", "a b c d e f g", " x\ty "] * 3
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"]
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))}
    counts = Counter(word for i, t in enumerate(texts) if not held[i] for word in tokens(t))
    total = sum(counts.values())
    rows = scoring.score_documents(docs, TOKENIZER).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens(texts[row.doc_id])
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[row.doc_id], len(own), total)
        assert row.n_known == sum(counts[w] > 0 for w in own)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert row.score < 0


def test_an_empty_table_has_no_scores(spark):
    assert scoring.score_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0


@pytest.mark.parametrize("held_pairs", [3, 9])
def test_rarer_pairs_count_as_much_when_joined(spark, monkeypatch, held_pairs):
    texts = ["the cat sat on the mat", "a cat and a dog sat", "the dog and the cat ran on", "on the mat ran a dog"] * 6
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    held = {r.doc_id: r.score for r in scoring.score_documents(docs, TOKENIZER).collect()}
    monkeypatch.setattr(scoring, "FREQUENT_PAIRS", held_pairs)
    joined = {r.doc_id: r.score for r in scoring.score_documents(docs, TOKENIZER).collect()}
    assert joined == pytest.approx(held, rel=1e-4)


def test_windows_without_scored_places_at_their_start_have_the_same_slopes(small):
    subwords, weights = small
    inputs, classes, used, _ = attention.windows(subwords, [np.arange(100) * 7 % 40], 1)
    parts = [attention.gradients(weights, inputs[rows], classes[rows], used[rows]) for rows in (slice(1), slice(1, None))]
    shares = [used[:1].sum() / used.sum(), used[1:].sum() / used.sum()]
    for name, whole in attention.gradients(weights, inputs, classes, used).items():
        assert shares[0] * parts[0][name] + shares[1] * parts[1][name] == pytest.approx(whole, abs=1e-6), name
