"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

The fingerprint's 64 bits are cut into three segments. If two fingerprints
differ in at most three bits, some two segments differ in at most one bit
each. The perfect binary Golay code maps every segment to its nearest
codeword; the codewords of a segment and of its one-bit neighbours therefore
always include the codeword of a segment one bit away. So each fingerprint is
filed under the codeword pairs of its own segments, looks up the pairs of all
near segments, and every candidate is verified on the full fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.components import connected_components
from tickline.llm.rows import ROW_ID, map_texts, numbered
from tickline.session import ensure_checkpoint_dir, ship_package

#: Generator polynomial of the (23, 12) Golay code, bit i for x to the power i.
GOLAY_POLYNOMIAL = 0b110001110101
#: First bit and length of the fingerprint's segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
HASH_SEED = 42
#: Hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 16
#: Fingerprints filed under one key that one task compares; more are split.
FILED_AT_ONCE = 4096


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, each weighted by its repeats."""
    words = text.encode().lower().split()  # of bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    if len(words) < shingle:
        shingles, n = [b" ".join(words)], 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle)))), len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n).view(np.uint8).reshape(n, 8)
    ones = sum(np.unpackbits(hashes[i : i + HASHES_AT_ONCE], axis=1, bitorder="little").sum(0, dtype=np.int64) for i in range(0, n, HASHES_AT_ONCE))
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """The key of each row and its fingerprint, as a signed long of the same bits."""

    def build():
        return lambda texts: [((f := fingerprint(t, shingle)) - (f >> 63 << 64),) for t in texts]

    return map_texts(docs, text, build, "_fp long", (key,))


def _remainder(words: np.ndarray) -> np.ndarray:
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    return words


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """The error pattern of at most three bits that each of the 2,048 syndromes stands for."""
    patterns = np.array([sum(1 << b for b in bits) for k in range(4) for bits in combinations(range(23), k)])
    table = np.zeros(2048, np.int64)
    table[_remainder(patterns)] = patterns
    return table


def codeword(words: np.ndarray) -> np.ndarray:
    """Index of the codeword nearest to each 23-bit word, at most three bits away."""
    return (words ^ _errors()[_remainder(words)]) >> 11


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For unsigned fingerprints: row, key, and whether the row is filed under the key (else it only looks there)."""
    near = []
    for first, bits in SEGMENTS:
        segment = (prints >> np.uint64(first) & np.uint64((1 << bits) - 1)).astype(np.int64)
        near.append(codeword(segment[:, None] ^ np.array([0] + [1 << b for b in range(bits)])))
    rows, keys, filed = [], [], []
    for k, (i, j) in enumerate(combinations(range(3), 2)):
        # The distinct codewords near each segment are few: one, or about six.
        for a in range(near[i].shape[1]):
            new_a = ~(near[i][:, :a] == near[i][:, a : a + 1]).any(1)
            for b in range(near[j].shape[1]) if new_a.any() else ():
                new = np.flatnonzero(new_a & ~(near[j][:, :b] == near[j][:, b : b + 1]).any(1))
                rows.append(new)
                keys.append(k << 24 | near[i][new, a] << 12 | near[j][new, b])
                filed.append(np.full(len(new), a == b == 0))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(filed)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 2048):
            prints = batch.column(0).slice(start, 2048).to_numpy(zero_copy_only=False)
            rows, keys, filed = golay_keys(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows]), pa.array(filed)], ["key", "fp", "filed"])


def _links(max_bits: int):
    """Compare fingerprints that look under a key with those filed there.

    Rows come ordered by key and part, filed ones first. Filed fingerprints
    that are linked already pass on one link only, so a dense group gives
    about as many links as members, not all its pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, homes, held, root = None, [], None, None
        for batch in batches:
            found_a, found_b = [], []
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            for key, part, fp, filed in zip(*(c.tolist() for c in columns)):
                if (key, part) != group:
                    group, homes, held = (key, part), [], None
                if filed:
                    homes.append(fp)
                    continue
                if not homes:
                    continue
                if held is None:
                    held, root = np.array(homes), np.arange(len(homes))
                near = np.flatnonzero(np.bitwise_count((held ^ fp).view(np.uint64)) <= max_bits)
                if len(near):
                    groups, first = np.unique(root[near], return_index=True)
                    found_a += [fp] * len(groups)
                    found_b += held[near[first]].tolist()
                    if len(groups) > 1:
                        root[np.isin(root, groups)] = groups[0]
            yield pa.RecordBatch.from_arrays([pa.array(found_a, pa.int64()), pa.array(found_b, pa.int64())], ["a", "b"])

    return run


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``_fp`` at most ``max_bits`` (up to three) apart.

    Not every close pair is listed, but any two are joined by a chain of links.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find fingerprints that differ in at most three bits")
    ship_package(prints.sparkSession)
    # Each fingerprint gives over a hundred rows, so a few small partitions would make a few long tasks.
    spread = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_fp")
    keyed = spread.mapInArrow(_with_keys, "key long, fp long, filed boolean")
    # Keys with many filed fingerprints are split; those that look there visit each part.
    crowded = keyed.filter("filed").groupBy("key").count().filter(F.col("count") > FILED_AT_ONCE)
    crowded = crowded.select("key", F.ceil(F.col("count") / FILED_AT_ONCE).cast("int").alias("parts"))
    keyed = keyed.join(crowded, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    filed = keyed.filter("filed").select("key", own.alias("part"), "fp", "filed")
    look = keyed.select("key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "fp", F.lit(False).alias("filed"))
    rows = filed.union(look).repartition("key", "part").sortWithinPartitions("key", "part", F.desc("filed"))
    return rows.mapInArrow(_links(max_bits), "a long, b long").filter("a <> b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Each row's key, its ``fingerprint`` (16 hex digits) and ``component_id``.

    Two texts are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest key that a row reaches over links,
    its own included. Copies meet as one fingerprint before any comparison.
    Null, empty and blank texts have fingerprint zero and are linked like any
    other; repeated rows stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, key, text, shingle).checkpoint()
    distinct = prints.groupBy("_fp").agg(F.min(key).alias("least")).checkpoint()
    groups = connected_components(near_links(distinct.select("_fp"), max_bits)).withColumnsRenamed({"node": "_fp", "component": "root"})
    rooted = distinct.join(groups, "_fp", "left").withColumn("root", F.coalesce("root", "_fp"))
    named = rooted.select("_fp", "root").join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    hexed = F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint")
    return prints.join(named.select("_fp", "component_id"), "_fp").select(key, hexed, "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: the one with the smallest key.

    Null keys come last, and of rows with equal keys the first read stays.
    Rows with different texts all stay, whatever their keys are.
    """
    rows = numbered(docs)
    placed = rows.select(F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), ROW_ID).alias("_place"), F.col(text).alias("_text"))
    first = near_duplicates(placed, "_place", "_text", shingle, max_bits).select(F.col("component_id")[ROW_ID].alias(ROW_ID)).distinct()
    return rows.join(first, ROW_ID, "left_semi").select(docs.columns)
