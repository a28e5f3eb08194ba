"""Divergence of sources against sums over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from farelight.llm import divergence


def plain_divergence(rows: list[tuple], least: int, top: int) -> list[tuple]:
    used, documents = defaultdict(Counter), defaultdict(Counter)
    for row in rows:
        lang, source, text = (value or "" for value in row)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        used[lang, source].update(terms)
        documents[lang].update(set(terms))
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    result = []
    for lang, in_documents in documents.items():
        kept = [term for term, n in in_documents.items() if n >= least]
        sources = {source: used[lang, source] for other, source in list(used) if other == lang}
        shares = {}
        for name, counts in [*sources.items(), (None, sum(sources.values(), Counter()))]:
            size = sum(counts[term] for term in kept) + 2 * len(kept)
            shares[name] = {term: 1 + 10**9 * (counts[term] + 2) // size for term in kept}
        for source, counts in sources.items():
            own, whole = shares[source], shares[None]
            pairs = sorted((-sum(gap(own[t], shares[other][t]) for t in kept), other.encode()) for other in sources if other != source)
            terms = sorted((-gap(own[t], whole[t]), t.encode()) for t in kept if counts[t] and own[t] > whole[t])[:top]
            result += [(lang, source, part, item.decode(), -value, rank + 1)
                       for part, found in (("pair", pairs), ("term", terms)) for rank, (value, item) in enumerate(found)]
    return sorted(result)


@pytest.mark.parametrize("groups, terms", [(32, 1024), (3, 5)])
def test_figures_equal_sums_over_all_terms(spark, monkeypatch, groups, terms):
    monkeypatch.setattr(divergence, "TILE_GROUPS", groups)
    monkeypatch.setattr(divergence, "TILE_TERMS", terms)
    pick = random.Random(groups)
    words = ["Alpha", "beta", "ÉTÉ", "été", "x1y", "don't", "ZETA", "中文", "q", "ß"]
    rows = [(pick.choice(["en", "en", "de", None]), pick.choice([None, *"ABCDEFGHIJ"]), " ".join(pick.choices(words, k=pick.randrange(12)))) for _ in range(150)]
    rows += [("xx", "alone", "rare"), ("yy", "empty", None), ("yy", "other", "1 2"), ("en", "K", "word " * 30_000), *rows[:5]]
    docs = spark.createDataFrame([(i, *row, 1) for i, row in enumerate(rows)], "doc_id long, lang string, source string, text string, value long")
    found = sorted(map(tuple, divergence.source_divergence(docs, least_documents=4, top_terms=3).collect()))
    assert found == plain_divergence(rows, 4, 3)


def test_no_row_gives_none(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, source string, text string")
    assert divergence.source_divergence(docs).count() == 0


def test_the_tree_visits_every_cell_in_use_once():
    pick = np.random.default_rng(4)
    one, other = pick.integers(1, 9, (5, 70)) * (pick.random((5, 70)) < 0.1), pick.integers(1, 9, (7, 70)) * (pick.random((7, 70)) < 0.1)
    visited = list(zip(*map(np.ndarray.tolist, divergence.cells_in_use(divergence.CountTree(one, 8), divergence.CountTree(other, 8), False))))
    assert sorted(visited) == [(i, j, t) for i in range(5) for j in range(7) for t in range(70) if one[i, t] or other[j, t]]
