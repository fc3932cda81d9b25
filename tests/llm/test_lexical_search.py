"""Ranked word search against scores of every document, on small rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from tickline.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score string, rank int, m string"  # the last three names clash with results


def terms(text):
    return Counter(TERM.findall("".join(c.lower() if c < "\x7f" else c for c in text or "")))


def ranked(docs, items, k):
    held = [(i, terms(t)) for i, t in docs if i is not None and terms(t)]
    length = sum(c.total() for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    found = []
    for item in {i for i, _ in items}:
        asked = set().union(*(terms(t) for i, t in items if i == item))
        weights = {t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[t] + 1))) for t in asked}
        scores = []
        for doc, counts in held:
            m = 50 + 50 * counts.total() * len(held) // length
            scores.append((-sum(weights[t] * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in asked & counts.keys()), doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return found


def test_ranks_equal_brute_force(spark, monkeypatch):
    draw = random.Random(5)
    words = ["w" + str(int(draw.expovariate(0.05))) for _ in range(400)] + ["É", "été", "12", "Über"]
    docs = [(i, " ".join(draw.choices(words, k=int(draw.expovariate(0.02)) + 1))) for i in range(300)]
    docs += [(500 + i, docs[3][1]) for i in range(40)]  # ties
    docs += [(7, docs[8][1]), (None, "w1 w2"), (900, None), (901, ""), (902, "-- !"), (903, "w1 " * 5000), (904, "W3-w4_w5")]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(20)] + [(3, "w4 unheard"), (None, "w1 W2"), (50, None), (51, "unheard")]
    found = lexical_search.rank_documents(spark.createDataFrame([(*d, "x", 1, "y") for d in docs], DOCS), spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, ranked(docs, items, 10)))


def test_strata_are_left_out_only_below_the_best():
    draw = np.random.default_rng(1)
    docs, vocabulary = 6000, 30
    held = draw.random((docs, vocabulary)) < 0.2
    doc, term = np.nonzero(held)
    counts = draw.integers(1, 9, len(doc))
    m = draw.integers(50, 90, docs)
    strata = lexical_search.Strata(np.arange(docs), m, doc, term, counts, vocabulary)
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for _ in range(20):
        asked, weights = draw.choice(vocabulary, 5, replace=False), draw.integers(0, 3000, 5)
        scores = np.zeros(docs, np.int64)
        for t, w in zip(asked, weights):
            own = term == t
            scores[doc[own]] += w * (10**9 * counts[own] // (1000 * counts[own] + 20 * m[doc[own]]))
        best = np.lexsort((np.arange(docs), -scores))[:7]
        assert [x.tolist() for x in strata.search(asked, weights, 7, none)] == [scores[best].tolist(), best.tolist()]


def test_queries_in_several_passes_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a{i % 3} b{i % 5} c") for i in range(30)], "doc_id long, text string")
    items = spark.createDataFrame([(str(i), f"a{i} b{i}") for i in range(5)], "item_id string, text string")
    whole = lexical_search.rank_documents(docs, items, 4).collect()
    monkeypatch.setattr(lexical_search, "QUERY_TERMS_AT_ONCE", 3)
    assert sorted(lexical_search.rank_documents(docs, items, 4).collect()) == sorted(whole) and whole
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
