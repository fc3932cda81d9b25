"""Exact top-k search by inner product over blocks with score bounds.

Vectors in order of their ids are cut into blocks. A block keeps its rows (a
forward index) and the largest and smallest value of every dimension, whose
products with a query, summed, bound the score of any row. For each query a
shard's blocks are visited from the highest bound down until the next bound
falls below the k-th best score so far; no row that could enter is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.session import ship_package

ROWS_IN_BLOCK = 1024
#: Vectors that one task holds while queries pass by.
ROWS_IN_SHARD = 1 << 16


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of (id, integer vector) rows that come ordered by id; of rows with one id the first counts."""
    last = None
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_IN_BLOCK):
            part = batch.slice(start, ROWS_IN_BLOCK)
            ids = part.column(0).to_numpy(zero_copy_only=False)
            first = np.append(last is None or ids[0] != last, ids[1:] != ids[:-1])
            last = ids[-1]
            vectors = part.column(1)
            sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes[first]):
                chosen = np.flatnonzero(first & (sizes == size))
                rows = np.array(vectors.take(pa.array(chosen)).flatten()).reshape(len(chosen), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(ids[chosen[0]])]), pa.array([int(size)], pa.int32()), pa.array([ids[chosen].astype("<i8").tobytes()]), pa.array([rows.astype("<i8").tobytes()])],
                    ["first", "size", "ids", "rows"],
                )


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, blocks, high, low = None, [], None, None
        for batch in batches:
            found: list[tuple[int, int, int]] = []
            for at, is_query, size, ids, rows in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(ids, "<i8")
                rows = np.frombuffer(rows, "<i8").reshape(len(ids), size)
                if (at, size) != shard:
                    shard, blocks, high = (at, size), [], None
                if not is_query:
                    blocks.append((ids, rows.astype(float), rows))
                    continue
                if not blocks:
                    continue
                if high is None:
                    high, low = (np.array([f(b[2], axis=0) if size else np.zeros(0) for b in blocks], float) for f in (np.max, np.min))
                    largest = max(np.abs(high).max(initial=0), np.abs(low).max(initial=0))
                for query, vector in zip(ids.tolist(), rows):
                    exact = float(np.abs(vector).max(initial=0)) * largest * size < 2**53
                    bounds = high @ np.maximum(vector, 0).astype(float) + low @ np.minimum(vector, 0).astype(float)
                    best: list[tuple[int, int]] = []  # (-score, id), best first
                    for b in np.argsort(-bounds, kind="stable").tolist():
                        # Beyond exact doubles, a bound may be off by its last digits.
                        if len(best) == k and bounds[b] * (1 + 1e-12 * np.sign(bounds[b])) < -best[-1][0]:
                            break
                        own, fast, whole = blocks[b]
                        scores = (fast @ vector.astype(float)).astype(np.int64) if exact else whole @ vector
                        other = np.flatnonzero(own != query)
                        if len(best) == k:
                            other = other[scores[other] >= -best[-1][0]]
                        if len(other) > k:
                            other = other[np.lexsort((own[other], -scores[other]))[:k]]
                        best = sorted(best + list(zip((-scores[other]).tolist(), own[other].tolist())))[:k]
                    found += [(query, i, -s) for s, i in best]
            columns = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "score"])

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query, but for the query's own id.

    Both tables hold an id and an ``array<long>``. Returns ``query_id``,
    ``rank`` from 1, the id and ``score``; ties go to the smaller id, and all
    rows are returned if there are fewer than ``k``. Null vectors and ones
    that hold nulls take no part; vectors of different length never meet; of
    repeated ids the smallest vector counts. Query blocks visit every shard,
    shards never move twice, and a task holds one shard.
    """
    ship_package(vectors.sparkSession)

    def blocks(rows: DataFrame) -> DataFrame:
        whole = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")).filter("id is not null and v is not null and not exists(v, x -> x is null)")
        ordered = whole.repartitionByRange("id").sortWithinPartitions("id", "v")
        return ordered.mapInArrow(_blocks, "first long, size int, ids binary, rows binary")

    shards = max(1, -(-vectors.count() // ROWS_IN_SHARD))
    held = blocks(vectors).withColumn("shard", F.pmod(F.xxhash64("first"), F.lit(shards)).cast("int")).withColumn("is_query", F.lit(False))
    asked = blocks(queries).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("is_query", F.lit(True))
    columns = ["shard", "is_query", "size", "ids", "rows"]
    met = held.select(columns).union(asked.select(columns)).repartition("shard", "size").sortWithinPartitions("shard", "size", "is_query", F.xxhash64("ids"))
    found = met.mapInArrow(_search(k), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
