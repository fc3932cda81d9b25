"""Repeated passages by MinHash over paragraphs.

A paragraph is a line of text. Its word shingles give a signature, banded so
that paragraphs as similar as asked for share a band almost surely. Those that
share one are compared by exact Jaccard similarity, links form components, and
one paragraph of every component stays. Passages pasted inside other
paragraphs are found by their words alone, wherever they start and end: each
run of words is filed under the least hash of a few words in it, equal runs
meet there, and neighbouring ones are joined to whole passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.components import connected_components
from tickline.llm.decontamination import only
from tickline.session import ensure_checkpoint_dir, ship_package

SHINGLE = 5
#: Shorter paragraphs (headings, licence lines) may repeat.
LEAST_WORDS = 40
#: Words from which a run of words counts as a passage.
RUN_WORDS = 25
#: Words whose least hash a run is filed under.
ANCHOR_WORDS = 8
#: Two paragraphs with similarity 0.8 share one of six bands of three values in 98.6 % of cases.
BANDS, BAND_ROWS = 6, 3
#: Paragraphs under one band that are compared in one task; fuller bands are split.
COMPARED_AT_ONCE = 2048
#: Pieces under one anchor that one task holds; those of fuller anchors meet by single runs.
HELD_AT_ONCE = 4096

_draw = np.random.default_rng(7)
_FACTORS = _draw.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def paragraphs(text: str, least: int = LEAST_WORDS) -> tuple[list[bytes], list[tuple[int, int]]]:
    """The text's lower-case words, and the first and end word of each paragraph."""
    words: list[bytes] = []
    lines = []
    for line in text.encode().lower().split(b"\n"):
        own = line.split()
        if len(own) >= least:
            lines.append((len(words), len(words) + len(own)))
        words += own
    return words, lines


def _signed(value: int) -> int:
    return value - (value >> 63 << 64)


def _describe(with_shingles: bool, least: int):
    """Rows for the paragraphs of (key, text): where they are, a digest, and a signature or the shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                out = []
                for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    words, lines = paragraphs(text or "", least)
                    for first, end in lines:
                        shingles = map(b" ".join, zip(*(words[first + i : end] for i in range(SHINGLE))))
                        own = np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64, end - first - SHINGLE + 1)
                        data = np.unique(own) if with_shingles else (own * _FACTORS[:, None]).min(1)
                        out.append((key, first, end - first, _signed(xxhash.xxh64_intdigest(own.tobytes())), data.tobytes()))
                columns = zip(*out) if out else [[]] * 5
                types = batch.column(0).type, pa.int32(), pa.int32(), pa.int64(), pa.binary()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "first", "n_words", "digest", "data"])

    return run


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(-1, BANDS, BAND_ROWS)
        mixed = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for row in range(BAND_ROWS):
            mixed = (mixed ^ values[:, :, row]) * _FACTORS[row]
            mixed = mixed ^ mixed >> np.uint64(31)
        digests = np.repeat(batch.column(0).to_numpy(), BANDS)
        yield pa.RecordBatch.from_arrays([pa.array(mixed.ravel().view(np.int64)), pa.array(digests)], ["band", "digest"])


class _Held:
    """Shingle sets that others are compared with, all at once."""

    def __init__(self, digests: list[int], sets: list[np.ndarray]):
        self.digests, self.sizes = np.array(digests), np.array([len(s) for s in sets])
        self.known, self.places = np.unique(np.concatenate(sets), return_inverse=True)
        self.starts = np.append(0, np.cumsum(self.sizes)[:-1])
        self.group = np.arange(len(sets))

    def links(self, digest: int, own: np.ndarray, similarity: float) -> list[int]:
        """One similar member of each group of linked sets; their groups become one."""
        at = np.minimum(np.searchsorted(self.known, own), len(self.known) - 1)
        marked = np.zeros(len(self.known), np.int32)
        marked[at[self.known[at] == own]] = 1
        common = np.add.reduceat(marked[self.places], self.starts)
        near = np.flatnonzero(common >= similarity * (len(own) + self.sizes - common))
        groups, first = np.unique(self.group[near], return_index=True)
        if len(groups) > 1:
            self.group[np.isin(self.group, groups)] = groups[0]
        return [d for d in self.digests[near[first]].tolist() if d != digest]


def _compare(similarity: float):
    """Link paragraphs that look under a band with similar ones held there.

    Rows come ordered by band and part, held ones first. Members of one group
    are linked to it once, so a group of near copies gives no pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, digests, sets, held = None, [], [], None
        for batch in batches:
            links = []
            for band, part, looks, digest, data in zip(*(c.to_pylist() for c in batch.columns)):
                if (band, part) != place:
                    place, digests, sets, held = (band, part), [], [], None
                own = np.frombuffer(data, np.uint64)
                if not looks:
                    digests.append(digest)
                    sets.append(own)
                elif sets:
                    held = held or _Held(digests, sets)
                    links += [(digest, other) for other in held.links(digest, own, similarity)]
            columns = zip(*links) if links else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])

    return run


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = a * _FACTORS[0] + b * _FACTORS[1]
    return (mixed ^ mixed >> np.uint64(32)) * _FACTORS[2]


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words, from the words' hashes."""
    n, size, done, whole = len(words) - width + 1, 1, 0, None
    while True:
        if width & size:
            part = words[done : done + n]
            whole = part if whole is None else _mix(whole, part)
            done += size
        if done == width:
            return whole
        words = _mix(words[:-size], words[size:])
        size *= 2


def _pieces(with_runs: bool):
    """Cut texts into pieces: consecutive runs of ``RUN_WORDS`` words with the same anchor.

    The anchor is the least hash of ``ANCHOR_WORDS`` words in a run, so it
    depends on the run's words alone and equal runs always have equal anchors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [(t or "").encode().lower().split() for t in part.column(1).to_pylist()]
                sizes = np.array([len(t) for t in texts])
                if sizes.sum() < RUN_WORDS:
                    continue
                words = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(texts)), np.uint64, sizes.sum())
                anchors = sliding_window_view(run_hashes(words, ANCHOR_WORDS), RUN_WORDS - ANCHOR_WORDS + 1).min(1)
                text = np.repeat(np.arange(len(texts)), sizes)
                whole = np.flatnonzero(text[: len(anchors)] == text[RUN_WORDS - 1 :])
                cuts = np.flatnonzero((np.diff(whole, prepend=-2) != 1) | (np.diff(anchors[whole], prepend=np.uint64(0)) != 0))
                firsts = whole[cuts]
                columns = [pa.array(anchors[firsts].view(np.int64))]
                if with_runs:
                    hashes = run_hashes(words, RUN_WORDS)[whole]
                    places = (firsts - (np.cumsum(sizes) - sizes)[text[firsts]]).astype(np.int32)
                    ends = pa.py_buffer((8 * np.append(cuts, len(whole))).astype(np.int32))
                    data = pa.Array.from_buffers(pa.binary(), len(cuts), [None, ends, pa.py_buffer(hashes)])
                    columns += [part.column(0).take(pa.array(text[firsts])), pa.array(places), data]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "key", "first", "data"][: len(columns)])

    return run


def _shared_runs(pieces: pa.Table) -> pa.RecordBatch:
    """Stretches of runs that texts with different keys share, each with the first place of the same runs.

    Pieces come ordered by anchor, key and place, all of an anchor together.
    """
    data = pieces["data"].to_pylist()
    hashes = np.frombuffer(b"".join(data), np.uint64)
    sizes = np.array([len(d) // 8 for d in data])
    piece = np.repeat(np.arange(len(data)), sizes)
    place = pieces["first"].to_numpy()[piece] + np.arange(len(piece)) - (np.cumsum(sizes) - sizes)[piece]
    keys = pieces["key"].combine_chunks()
    code = keys.dictionary_encode().indices.to_numpy()[piece]
    order = np.argsort(hashes, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
    ends = np.append(starts[1:], len(order))
    shared = code[order[starts]] != code[order[ends - 1]]
    source = np.full(len(order), -1)
    source[order] = np.repeat(np.where(shared, order[starts], -1), ends - starts)
    found = np.flatnonzero(source >= 0)
    source = source[found]
    new = (np.diff(found, prepend=-2) != 1) | (np.diff(source, prepend=-2) != 1)
    new |= (np.diff(piece[found], prepend=-1) != 0) | (np.diff(piece[source], prepend=-1) != 0)
    cuts = np.flatnonzero(new)
    lengths = np.diff(np.append(cuts, len(found)))
    at, of = found[cuts], source[cuts]
    columns = [keys.take(pa.array(piece[at])), pa.array(place[at], pa.int32()), pa.array(lengths, pa.int32())]
    columns += [keys.take(pa.array(piece[of])), pa.array(place[of], pa.int32())]
    return pa.RecordBatch.from_arrays(columns, ["key", "first", "runs", "source", "source_first"])


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column(0).to_numpy()
        # The last anchor's pieces may go on in the next batch.
        last = int(np.flatnonzero(anchors == anchors[-1])[0])
        if last or held and held[-1].column(0)[-1].as_py() != anchors[0]:
            whole = pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
            yield _shared_runs(whole)
        held.append(batch.slice(last))
    if held:
        yield _shared_runs(pa.Table.from_batches(held))


def _single_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of the pieces by itself, with its place."""
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            data = part.column(3).to_pylist()
            sizes = np.array([len(d) // 8 for d in data])
            piece = np.repeat(np.arange(len(data)), sizes)
            place = part.column(2).to_numpy()[piece] + np.arange(len(piece)) - (np.cumsum(sizes) - sizes)[piece]
            columns = [pa.array(np.frombuffer(b"".join(data), np.int64)), part.column(1).take(pa.array(piece)), pa.array(place, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["run", "key", "first"])


def _shared_singly(pieces: DataFrame, kind: str) -> DataFrame:
    """The same rows as ``_match`` gives, found by aggregation, so no task holds a common run's places."""
    runs = pieces.mapInArrow(_single_runs, f"run long, key {kind}, first int").checkpoint()  # read twice, made from all texts
    sources = runs.groupBy("run").agg(F.min(F.struct("key", "first")).alias("of"), F.max("key").alias("last")).filter("of.key <> last")
    return runs.join(sources, "run").select("key", "first", F.lit(1).alias("runs"), F.col("of.key").alias("source"), F.col("of.first").alias("source_first"))


def shared_passages(texts: DataFrame, held_at_once: int = HELD_AT_ONCE) -> DataFrame:
    """Every run of ``RUN_WORDS`` words or more that texts with different keys share, up to its exact ends.

    Takes ``key`` and text. A place is listed with the first text that has the
    same words; one stretch of that text, and all that repeats parts of it,
    are a group. ``keep`` is true for that stretch alone.
    """
    kind = texts.schema["key"].dataType.simpleString()
    anchors = texts.mapInArrow(_pieces(False), "anchor long").groupBy("anchor").count().filter("count > 1").checkpoint()
    pieces = texts.mapInArrow(_pieces(True), f"anchor long, key {kind}, first int, data binary")
    crowded = F.col("count") > held_at_once
    rows = only(pieces, anchors.filter(~crowded), "anchor").repartition("anchor").sortWithinPartitions("anchor", "key", "first")
    runs = rows.mapInArrow(_match, f"key {kind}, first int, runs int, source {kind}, source_first int")
    runs = runs.union(_shared_singly(only(pieces, anchors.filter(crowded), "anchor"), kind))
    # Stretches that go on in the next piece become one.
    line = Window.partitionBy("key", "source", "shift").orderBy("first")
    before = F.lag(F.col("first") + F.col("runs")).over(line)
    marked = runs.withColumn("shift", F.col("first") - F.col("source_first")).withColumn("new", F.when(before == F.col("first"), 0).otherwise(1))
    parts = marked.withColumn("part", F.sum("new").over(line))
    joined = parts.groupBy("key", "source", "shift", "part").agg(F.min("first").alias("first"), F.sum("runs").cast("int").alias("runs")).checkpoint()
    origins = joined.filter("key = source and shift = 0").select("source", F.col("first").alias("low"), (F.col("first") + F.col("runs")).alias("high"))
    at = F.col("first") - F.col("shift")
    found = joined.join(origins, "source").filter((at >= F.col("low")) & (at < F.col("high")))
    return found.select("key", "first", (F.col("runs") + RUN_WORDS - 1).alias("n_words"), F.xxhash64("source", "low").alias("group_id"), F.col("source").alias("group_first"), F.expr("key = source and shift = 0").alias("keep"))


def repeated_paragraphs(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS, similarity: float = 0.8) -> DataFrame:
    """Passages that texts with different keys share, exactly or nearly.

    Returns for each place its key, ``first_word`` and ``n_words``,
    ``group_id``, ``group_first`` (the smallest key of the group) and
    ``keep``, true for the group's first place; the others, also those in the
    same text, can be removed. Places may overlap. Paragraphs under ``least_words`` words may have near
    copies, and equal runs under ``RUN_WORDS`` words may repeat; null, empty and unique texts give no rows,
    and what only repeats within one key's texts stays.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    kind = docs.schema[key].dataType.simpleString()
    fields = f"key {kind}, first int, n_words int, digest long, data binary"
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("_text")).filter("key is not null")
    places = texts.mapInArrow(_describe(False, max(least_words, SHINGLE)), fields).checkpoint()

    # Copies meet first; only one of each paragraph goes into the bands.
    classes = places.groupBy("digest").agg(F.min(F.struct("key", "first")).alias("place"), F.max("key").alias("last"))
    lines = places.groupBy("digest").agg(F.min("key").alias("least"), F.min("data").alias("data"))
    banded = lines.select("digest", "data").mapInArrow(_band_keys, "band long, digest long")
    met = banded.withColumn("n", F.count("*").over(Window.partitionBy("band"))).filter("n > 1").checkpoint()

    near = lines.join(met.select("digest").distinct(), "digest", "left_semi").select("digest", "least")
    sources = texts.join(near.select(F.col("least").alias("key")).distinct(), "key", "left_semi")
    shingles = sources.mapInArrow(_describe(True, max(least_words, SHINGLE)), fields).select("digest", "data")
    shingles = shingles.join(near.select("digest"), "digest", "left_semi").dropDuplicates(["digest"])
    full = met.withColumn("parts", F.ceil(F.col("n") / COMPARED_AT_ONCE).cast("int")).join(shingles, "digest")
    held = full.select("band", F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int").alias("part"), F.lit(False).alias("looks"), "digest", "data")
    looks = full.select("band", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("looks"), "digest", "data")
    rows = held.union(looks).repartition("band", "part").sortWithinPartitions("band", "part", "looks", "digest")
    groups = connected_components(rows.mapInArrow(_compare(similarity), "a long, b long"))

    joined = classes.join(groups.withColumnRenamed("node", "digest"), "digest", "left").withColumn("group_id", F.coalesce("component", "digest"))
    shared = joined.groupBy("group_id").agg(F.min("place").alias("place"), F.max("last").alias("last")).filter("place.key <> last")
    repeated = joined.select("digest", "group_id").join(shared.drop("last"), "group_id")
    kept = F.struct("key", "first") == F.col("place")
    lines = places.join(repeated, "digest").select("key", "first", "n_words", "group_id", F.col("place.key").alias("group_first"), kept.alias("keep"))
    found = lines.union(shared_passages(texts))
    return found.select(F.col("key").alias(key), F.col("first").alias("first_word"), "n_words", "group_id", "group_first", "keep")
