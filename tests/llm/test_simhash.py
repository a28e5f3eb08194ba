"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from farelight.llm import simhash
from farelight.llm.components import connected_components


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(values: list[int], bits: int) -> list[int]:
    """Smallest position that links lead to, for each value, by comparing all pairs."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= bits and root[j] > root[i]:
                    root[j], changed = root[i], True
    return root


def test_groups_equal_those_of_all_pairs(spark):
    pick = random.Random(3)
    words = ["alpha", "Beta", "gamma", "délta", "EPSILON", "zeta"]
    base = [" ".join(pick.choices(words, k=60)) for _ in range(12)]
    texts = [None, "", " \n", "one", "ONE", "two words", *base, *base[:3]]
    texts += [text + " extra" * pick.randrange(3) for text in base for _ in range(3)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = [plain_fingerprint(t or "") for t in texts]
    expected = groups_of(prints, 4)
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.fingerprint % (1 << 64) == prints[row.doc_id]
        assert row.component_id == expected[row.doc_id]
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


def test_one_of_each_group_stays_whatever_the_ids(spark):
    pick = random.Random(8)
    a, b, c, d, e = (" ".join(str(pick.random()) for _ in range(60)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (2, c), (None, d), (3, e), (3, a)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string")
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(3, a), (None, b), (1, c), (1, d), (3, e)} and kept.count() == 5


def test_parts_of_a_large_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGEST_GROUP", 8)
    pick = random.Random(4)
    centre = pick.getrandbits(64)
    values = {centre ^ sum(1 << b for b in pick.sample(range(64), 3)) for _ in range(60)} | {pick.getrandbits(64) for _ in range(20)}
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    found = {r.node: r.root for r in connected_components(simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))).collect()}
    expected = groups_of(values, 4)
    together = {}
    for value, group in zip(signed, expected):
        together.setdefault(group, set()).add(found.get(value, value))
    assert all(len(roots) == 1 for roots in together.values()) and len(set.union(*together.values())) == len(together)


def test_a_long_path_is_one_component(spark):
    rows = [(i, i + 1) for i in range(100)] + [(500, 500), (700, 600), (600, 700)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 101)} | {700: 600}


def test_an_empty_table_has_no_groups(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
