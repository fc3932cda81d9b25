"""Packing tokenized documents into training sequences of a fixed size, by minimum bin slack.

A sequence is filled with the pieces that leave the least room: the longest
piece left, and those further lengths whose sum comes closest to the rest. A
dynamic program over a bit set of reachable sums finds them. As only lengths
matter, the plan is made from the number of pieces of each length, a table no
longer than a sequence, and a combination is repeated while its lengths last.
Every piece then finds its place from its number among those of its length.
"""

from __future__ import annotations

import json
import re
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from tickline.llm.byte_bpe import SPLIT_PATTERN
from tickline.llm.rows import map_texts
from tickline.session import ship_package, work_dir

CAPACITY = 1024
#: Blanks in a row from which on the fast encoder would run out of stack.
MANY_BLANKS = re.compile(r"\s{10000}")
#: Bits of a piece's number among those of its length.
NUMBER_BITS = 44


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class JsonEncoder:
    """Token ids by a byte-level BPE vocabulary in the format of the ``tokenizers`` library.

    Such a vocabulary numbers its tokens in the order of their merges, so the
    faster ``tiktoken`` gives the same ids. Texts with very many blanks in a
    row exceed its stack and go through ``tokenizers``. Names of special
    tokens in a text are ordinary text.
    """

    def __init__(self, vocabulary: str):
        self.reference = Tokenizer.from_str(vocabulary)
        self.reference.encode_special_tokens = True
        content = json.loads(vocabulary)
        special = {t["content"] for t in content["added_tokens"]}
        byte_of = byte_characters()
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> list[int]:
        if MANY_BLANKS.search(text):
            return self.reference.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def fullest(counts: list[int], longest: int, capacity: int) -> dict[int, int]:
    """How often each length stands in the fullest sequence that holds a piece of the ``longest`` length.

    ``counts[n]`` pieces of length ``n`` are left. Of equally full
    combinations one of long pieces is taken; short ones fit later, too.
    """
    room = capacity - longest
    within = (1 << room + 1) - 1
    sums, steps = 1, []
    for length in range(min(room, longest), 0, -1):
        spare = min(counts[length] - (length == longest), room // length)
        copies = 1
        while spare > 0:
            copies = min(copies, spare)
            steps.append((sums, length, copies))
            sums |= sums << length * copies & within
            spare -= copies
            copies *= 2
        if sums >> room:
            break
    rest = sums.bit_length() - 1
    chosen = {longest: 1}
    for before, length, copies in reversed(steps):
        if not before >> rest & 1:
            rest -= length * copies
            chosen[length] = chosen.get(length, 0) + copies
    return chosen


def plan(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Places for ``counts[n]`` pieces of each length ``n``.

    Returns sorted keys, ``length << NUMBER_BITS | number`` of the first piece
    of a stretch, and a row for each: first sequence, pieces of this length in
    every sequence, and where the first of them starts.
    """
    left = [counts.get(n, 0) for n in range(capacity + 1)]
    keys, rows, used, sequence = [], [], [0] * (capacity + 1), 0
    for longest in range(capacity, 0, -1):
        while left[longest]:
            chosen = fullest(left, longest, capacity)
            times = min(left[length] // copies for length, copies in chosen.items())
            start = 0
            for length, copies in chosen.items():
                keys.append(length << NUMBER_BITS | used[length])
                rows.append((sequence, copies, start))
                used[length] += copies * times
                left[length] -= copies * times
                start += length * copies
            sequence += times
    order = np.argsort(np.array(keys, np.int64))
    return np.array(keys, np.int64)[order], np.array(rows, np.int64).reshape(-1, 3)[order]


def cut(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY, end_id: int = 2, key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """The pieces of every document: the key, ``piece`` from 0, ``start``, ``length`` and ``ids_crc32``.

    A document is its text's ids and ``end_id``. One that is longer than
    ``capacity`` is cut so that all pieces but the first are full. ``part`` and
    ``nth`` number the pieces of each length within a task. Call it through
    ``pack``, which writes the result before anything depends on the numbers.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def build():
        encode = JsonEncoder(vocabulary.value)
        part = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)

        def pieces(text: str) -> list[tuple]:
            ids = np.array([*encode(text), end_id], "<u4")
            ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            found, start = [], 0
            for number, end in enumerate(ends):
                own = ids[start:end]
                row = number, start, len(own), zlib.crc32(own.tobytes()), seen[len(own)]
                found.append((*row, own.tolist()) if with_ids else row)
                seen[len(own)] += 1
                start = end
            return found

        return lambda texts: [(part, pieces(t)) for t in texts]

    fields = "piece int, start long, length long, ids_crc32 long, nth long" + ", ids array<int>" * with_ids
    found = map_texts(docs, text, build, f"_part int, _pieces array<struct<{fields.replace(' ', ':').replace(',:', ',')}>>", (key,))
    return found.select(key, "_part", F.explode("_pieces").alias("_piece")).select(key, F.col("_part").alias("part"), "_piece.*")


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` instead of ``part`` and ``nth``.

    Only the number of pieces of each length reaches the driver. A length that
    a large share of all pieces have needs no common task: its pieces are
    numbered within the tasks that made them, and the tasks' counts add up.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("_n"))
    before = counts.select("length", "part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    totals = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    keys, rows = plan(totals, capacity)

    def find(batches):
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_number"))
            at = np.searchsorted(keys, length << NUMBER_BITS | number, side="right") - 1
            first, copies, start = rows[at].T
            turn, copy = np.divmod(number - (keys[at] & (1 << NUMBER_BITS) - 1), copies)
            kept = batch.drop_columns(["_number"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(first + turn), pa.array(start + copy * length)], [*kept.schema.names, "sequence_id", "offset"])

    numbered = pieces.join(before, ["length", "part"]).withColumn("_number", F.col("nth") + F.col("_before"))
    numbered = numbered.select(*(c for c in pieces.columns if c not in ("part", "nth")), "_number")
    schema = StructType([*(f for f in numbered.schema if f.name != "_number"), StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return numbered.mapInArrow(find, schema)


def pack(docs: DataFrame, vocabulary_path: str, capacity: int = CAPACITY, end_id: int = 2, key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as minimum bin slack finds.

    Returns one row per piece: the key, ``piece``, ``start``, ``length`` and
    ``ids_crc32`` as in ``cut``, the ``sequence_id`` and the ``offset`` there;
    ``with_ids`` adds the ids, from which ``sequences`` builds the training
    rows. Null and empty texts are one piece, the end id alone. Repeated rows,
    also those with null or equal keys, are packed each for itself; other
    columns are ignored. The time to plan grows with the square of
    ``capacity``, not with the documents.
    """
    path = work_dir(docs.sparkSession, "pieces")
    cut(docs, vocabulary_path, capacity, end_id, key, text, with_ids).write.parquet(path)
    return place(docs.sparkSession.read.parquet(path), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences, from ``pack(..., with_ids=True)``: ``sequence_id``, ``ids`` and ``starts``, where each piece begins."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("starts"))
