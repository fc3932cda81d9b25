"""Text quality by compression under dictionaries of good and of bad text.

A text that resembles the good examples compresses better with their
dictionary than with the bad ones'. The difference of the two sizes, per byte
of text, and the size itself (repetitive text shrinks under any dictionary)
are turned into a probability by logistic calibration.
"""

from __future__ import annotations

import random

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from tickline.llm.rows import map_texts
from tickline.llm.samples import Calibration, labelled_sample

DICTIONARY_BYTES = 1 << 17
LEVEL = 5
#: Texts are compressed in blocks of this size, so that the dictionary counts throughout a long text.
BLOCK = 2048
#: Bytes that count for every text, so that very short ones don't give extreme rates.
BASE_BYTES = 20


def content_dictionary(texts: list[str], seed: int = 7) -> bytes:
    """Pieces of all texts, from random places, up to the dictionary's size."""
    place = random.Random(seed)
    share = DICTIONARY_BYTES // max(1, len(texts))
    pieces = []
    for raw in (t.encode() for t in texts):
        start = place.randrange(max(1, len(raw) - share + 1))
        pieces.append(raw[start : start + share])
    return b"".join(pieces)


class CompressionFeatures:
    """The normalised size difference and the size under the good dictionary, for one text."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(content) >= 8 else None
            self.compressors.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False))
        self.empty = [len(c.compress(b"")) for c in self.compressors]

    def __call__(self, text: str) -> tuple[float, float]:
        raw = text.encode()
        blocks = [raw[i : i + BLOCK] for i in range(0, len(raw), BLOCK)]
        good, bad = (sum(len(c.compress(b)) - e for b in blocks) for c, e in zip(self.compressors, self.empty))
        return (bad - good) / (len(raw) + BASE_BYTES), good / (len(raw) + BASE_BYTES)


def train_quality(sample: list[tuple[str, int]], share: float) -> tuple[bytes, bytes, Calibration]:
    """Dictionaries from every second text of each class, calibrated on the others."""
    held: list[tuple[str, int]] = []
    parts: dict[int, list[str]] = {0: [], 1: []}
    for value in (0, 1):
        own = [t for t, y in sample if y == value]
        parts[value] = own[::2]
        held += [(t, value) for t in own[1::2]]
    good, bad = content_dictionary(parts[1]), content_dictionary(parts[0])
    features = CompressionFeatures(good, bad)
    measured = np.array([features(t) for t, _ in held]).reshape(-1, 2)
    return good, bad, Calibration(measured, np.array([y for _, y in held]), strength=1e-2, share=share)


def score_quality(docs: DataFrame, training_docs: DataFrame, labels: DataFrame, per_class: int = 1500, label: str = "quality", key: str = "doc_id", text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Each row's key, ``score`` (probability of label 1) and ``predicted`` (1 from ``threshold`` on).

    The model is fitted on at most ``per_class`` labelled texts of each class
    of ``training_docs``; nothing but the text enters a score. Null and empty
    texts get the score of an empty text. Without any labels every score is
    one half. Repeated rows stay.
    """
    sample, counts = labelled_sample(training_docs, labels, label, per_class, key, text)
    good, bad, calibrate = train_quality(sample, counts.get(1, 0) / sum(counts.values()) if counts else 0.5)

    def build():
        features = CompressionFeatures(good, bad)

        def compute(texts: list[str]) -> list[tuple]:
            scores = calibrate(np.array([features(t) for t in texts])).tolist()
            return [(s, int(s >= threshold)) for s in scores]

        return compute

    return map_texts(docs, text, build, "score double, predicted int", (key,))
