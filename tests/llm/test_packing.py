"""Packing documents: every token keeps its place, and sequences are nearly full."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickline.llm import packing

DOCS = "doc_id long, text string, piece string, part int, ids string"  # the last three names clash with results


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_all_ids_are_packed_once_without_gaps(spark, vocabulary):
    draw = random.Random(4)
    parts = ["the ", "a", " house", "\n", "é", "你", "zq", "12 ", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=int(draw.expovariate(0.01)))) for _ in range(200)]
    texts += [None, "", " " * 30_000 + "x", "ab" * 4000, texts[0], texts[0]]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, "no key"), (3, "same key")]
    packed = packing.pack(spark.createDataFrame([(*d, "x", 1, "y") for d in docs], DOCS), vocabulary, capacity=64, with_ids=True).cache()
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    rows = packed.collect()
    found = Counter()
    pieces = defaultdict(list)
    for r in rows:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        assert r.length == 64 or r.piece == 0
        pieces[r.doc_id].append((r.piece, r.start, r.ids))
    for key, own in pieces.items():
        if key != 3:
            own.sort()
            assert [p for p, *_ in own] == list(range(len(own)))
            assert [s for _, s, _ in own] == [sum(len(i) for *_, i in own[:k]) for k in range(len(own))]
            found[key, tuple(t for *_, ids in own for t in ids)] += 1
    assert found == Counter((k, (*tokenizer.encode(t or "", add_special_tokens=False).ids, 2)) for k, t in docs if k != 3)

    sequences = {r.sequence_id: r for r in packing.sequences(packed).collect()}
    for r in rows:
        own = sequences[r.sequence_id]
        assert own.ids[r.offset : r.offset + r.length] == r.ids and r.offset in own.starts
    total = sum(r.length for r in rows)
    assert sum(len(s.ids) for s in sequences.values()) == total and max(len(s.ids) for s in sequences.values()) <= 64
    assert len(sequences) <= total / 64 * 1.02 + 1


def test_fullest_combination_equals_a_search_of_all():
    draw = random.Random(6)
    for _ in range(200):
        left = [0, *(draw.choice((0, 0, 0, 1, 2)) for _ in range(20))]
        longest = max((n for n in range(21) if left[n]), default=0)
        if not longest:
            continue
        sums = {longest}
        for length in range(1, 21):
            for _ in range(left[length] - (length == longest)):
                sums |= {s + length for s in sums if s + length <= 24}
        chosen = packing.fullest(left + [0] * 4, longest, 24)
        assert sum(n * c for n, c in chosen.items()) == max(sums)
        assert all(c <= left[n] for n, c in chosen.items()) and chosen[longest]


def test_empty_table(spark, vocabulary):
    assert packing.pack(spark.createDataFrame([], DOCS), vocabulary).count() == 0
