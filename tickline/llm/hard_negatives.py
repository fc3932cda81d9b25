"""Hard negatives for contrastive training, found through summaries of vector segments.

Every vector is stored with the mean and the deviation of its segments. For
two vectors, a segment adds its length times the product of the means to the
inner product, give or take its length times the product of the deviations.
Summed up, that bounds the score of any pair. Most pairs are ruled out by a
few long segments, further ones by their parts; the rest are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.session import ship_package, work_dir

#: Segments of a vector, and how many of them make a longer one.
SEGMENTS, JOINED = 16, 4
#: Bytes of vectors that a task holds while anchors pass by, and vectors that are worth a task of their own.
SHARD_BYTES, LEAST_ROWS = 64 << 20, 1 << 13
#: Anchors that pass one shard in a task; more are dealt to further tasks.
ANCHORS_IN_GROUP = 1 << 17


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.array(column.flatten()).reshape(len(column), width)


def segment_starts(size: int) -> np.ndarray:
    return np.unique(np.linspace(0, size, min(SEGMENTS, size), endpoint=False).astype(int))


def summarise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of every segment of every vector."""
    if not vectors.shape[1]:
        return np.zeros((2, len(vectors), 0))
    starts = segment_starts(vectors.shape[1])
    lengths = np.diff(np.append(starts, vectors.shape[1]))
    means = np.add.reduceat(vectors, starts, axis=1) / lengths
    apart = (vectors - np.repeat(means, lengths, axis=1)) ** 2
    return means, np.sqrt(np.add.reduceat(apart, starts, axis=1) / lengths)


def join_segments(means: np.ndarray, deviations: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The summaries of segments that consist of ``JOINED`` given ones each."""
    starts = np.arange(0, len(lengths), JOINED)
    longer = np.add.reduceat(lengths, starts)
    joint = np.add.reduceat(means * lengths, starts, axis=1) / longer
    apart = (deviations**2 + (means - np.repeat(joint, np.diff(np.append(starts, len(lengths))), axis=1)) ** 2) * lengths
    return joint, np.sqrt(np.add.reduceat(apart, starts, axis=1) / longer), longer


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            part = batch.take(pa.array(np.flatnonzero(sizes == size)))
            both = summarise(matrix(part.column("vector"), size).astype(float))
            lists = (pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64())) if x.shape[1] else pa.array([[]] * len(x), pa.list_(pa.float64())) for x in both)
            yield pa.RecordBatch.from_arrays([*part.columns, *lists], [*part.schema.names, "means", "deviations"])


class Shard:
    """Vectors that anchors are compared with, in order of their labels."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, means: np.ndarray, deviations: np.ndarray):
        order = np.lexsort((ids, labels))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.floats = self.vectors.astype(float)
        self.largest = np.abs(self.floats).max(initial=0) * vectors.shape[1]
        lengths = np.diff(np.append(segment_starts(vectors.shape[1]), vectors.shape[1])) if vectors.shape[1] else np.zeros(0)
        fine = means[order], deviations[order], lengths
        self.levels = [join_segments(*fine), fine] if len(lengths) else []

    def search(self, anchor: int, label: int, vector: np.ndarray, means: np.ndarray, deviations: np.ndarray, same: bool, bands: list[tuple[float, float]], k: int) -> Iterator[tuple[int, int, int]]:
        """Number of a band, id and score of the ``k`` best rows of the same or of other labels in each band of scores."""
        first, last = np.searchsorted(self.labels, (label, label + 1))
        rows = np.arange(first, last) if same else np.append(np.arange(first), np.arange(last, len(self.ids)))
        rows = rows[self.ids[rows] != anchor]
        size = self.largest * np.abs(vector).max(initial=0)
        slack = 0.5 + 1e-12 * size  # scores are whole numbers; sums of doubles may be off by their last digits
        own = (means[None], deviations[None], self.levels[1][2]) if self.levels else None
        for (centres, reach, lengths), mine in zip(self.levels, (join_segments(*own), own) if own else ()):
            middle = centres[rows] @ (mine[0][0] * lengths)
            width = reach[rows] @ (mine[1][0] * lengths) + slack
            low, high = middle - width, middle + width
            near = np.zeros(len(rows), bool)
            for least, most in bands:
                sure = low[(low >= least) & (high <= most)]
                if len(sure) >= k:  # so many rows reach at least this score
                    least = np.partition(sure, -k)[-k]
                near |= (high >= least) & (low <= most)
            rows = rows[near]
        scores = (self.floats[rows] @ vector.astype(float)).astype(np.int64) if size < 2**53 else self.vectors[rows] @ vector
        for number, (least, most) in enumerate(bands):
            within = np.flatnonzero((scores >= least) & (scores <= most))
            best = within[np.lexsort((self.ids[rows[within]], -scores[within]))[:k]]
            yield from ((number, i, s) for i, s in zip(self.ids[rows[best]].tolist(), scores[best].tolist()))


def _search(same: bool, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, shard = None, [], None
        for batch in batches:
            found: list[tuple] = []
            cells = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("cell", "size", "is_anchor")], 1)
            starts = np.flatnonzero(np.append(True, (cells[1:] != cells[:-1]).any(1))) if len(cells) else []
            for start, end in zip(starts, [*starts[1:], len(cells)]):
                cell, size, is_anchor = cells[start].tolist()
                part = batch.slice(start, end - start)
                ids, labels = (part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                segments = len(segment_starts(size)) if size else 0
                rows = ids, labels, matrix(part.column("vector"), size), matrix(part.column("means"), segments), matrix(part.column("deviations"), segments)
                if (cell, size) != group:
                    group, held, shard = (cell, size), [], None
                if not is_anchor:
                    held.append(rows)
                    continue
                if not held:
                    continue
                shard = shard or Shard(*map(np.concatenate, zip(*held)))
                for *row, bands in zip(*rows, part.column("bands").to_pylist()):
                    limits = [(b["least"], b["most"]) for b in bands] if bands is not None else [(-np.inf, np.inf)]
                    found += ((row[0], *f) for f in shard.search(*row, same, limits, k))
            columns = zip(*found) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "band", "id", "score"])

    return run


def best_rows(rows: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """For each anchor and each of its ``bands`` of scores, the ``k`` best rows of its label, or of others, with ``rank``.

    Rows are dealt to shards and anchors to groups; a task compares one group
    with one shard, which it holds, while the anchors stream by.
    """
    sized = rows.agg(F.count("*").alias("n"), F.max("size").alias("size")).first()
    shards = max(-(-sized["n"] * (sized["size"] or 1) * 8 // SHARD_BYTES), -(-min(sized["n"], 64 * LEAST_ROWS) // LEAST_ROWS), 1)
    groups = max(1, -(-anchors.count() // ANCHORS_IN_GROUP))
    columns = ["cell", "size", "is_anchor", "id", "label", "vector", "means", "deviations", "bands"]

    def dealt(table: DataFrame, own: Column, others: int, cell: Column, is_anchor: bool) -> DataFrame:
        spread = table.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        return spread.withColumn("cell", cell).withColumn("is_anchor", F.lit(is_anchor)).select(columns)

    mixed = F.xxhash64("id")
    held = dealt(rows.withColumn("bands", F.lit(None).cast(anchors.schema["bands"].dataType)), F.pmod(mixed, F.lit(shards)), groups, F.col("_own") * groups + F.col("_other"), False)
    asked = dealt(anchors, F.pmod(mixed, F.lit(groups)), shards, F.col("_other") * groups + F.col("_own"), True)
    met = held.union(asked).repartition(shards * groups, "cell", "size").sortWithinPartitions("cell", "size", "is_anchor")
    found = met.mapInArrow(_search(same, k), "anchor_id long, band long, id long, score long")
    best = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def hundredths(score: Column, percent: int) -> Column:
    """``percent`` hundredths of a whole number, rounded down."""
    return F.floor(score.cast("decimal(20,0)") * percent / 100).cast("long")


def mine_hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90, key: str = "vec_id", label: str = "label", vector: str = "vector"
) -> DataFrame:
    """Rows of other labels that score nearly as high for an anchor as one of its own label.

    ``rows`` holds a whole-number key and label and an ``array<long>``;
    ``anchors`` holds keys of it. An anchor's positives are the ``positives``
    best other rows of its label. For each, the ``negatives`` best rows of
    other labels are returned whose score is between ``least_percent`` and
    ``most_percent`` of the positive's: ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Scores are inner products, ties go to the smaller key.

    Rows with a null in any of the three columns or in the vector take no
    part. Of rows with one key the one with the smallest label, then vector,
    counts. Vectors of different length never meet. Anchors without a positive,
    and positives without a negative, have no rows. Other columns are ignored.
    """
    spark = rows.sparkSession
    ship_package(spark)
    whole = rows.select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")).alias("own"))
    whole = whole.filter("id is not null and own.label is not null and own.vector is not null and not exists(own.vector, x -> x is null)")
    single = whole.groupBy("id").agg(F.min("own").alias("own")).select("id", "own.*", F.size("own.vector").alias("size"))
    path = work_dir(spark, "segment-summaries")
    single.mapInArrow(_summaries, "id long, label long, vector array<long>, size int, means array<double>, deviations array<double>").write.parquet(path)
    stored = spark.read.parquet(path)
    chosen = stored.join(anchors.select(F.col(key).cast("long").alias("id")).distinct(), "id", "left_semi")

    bands = "array<struct<id: long, score: long, least: long, most: long>>"
    found = best_rows(stored, chosen.withColumn("bands", F.lit(None).cast(bands)), True, positives)
    band = F.struct("rank", "id", "score", (-hundredths(-F.col("score"), least_percent)).alias("least"), hundredths(F.col("score"), most_percent).alias("most"))
    path = work_dir(spark, "positives")
    found.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(band)).alias("bands")).write.parquet(path)
    positive = spark.read.parquet(path)
    limits = positive.select("id", F.transform("bands", lambda b: F.struct(b["id"].alias("id"), b["score"].alias("score"), b["least"].alias("least"), b["most"].alias("most"))).alias("bands"))
    near = best_rows(stored, chosen.join(limits, "id"), False, negatives)
    pairs = positive.select(F.col("id").alias("anchor_id"), F.posexplode("bands").alias("band", "positive"))
    named = near.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(pairs, ["anchor_id", "band"])
    return named.select("anchor_id", F.col("positive.id").alias("positive_id"), "rank", "negative_id", F.col("positive.score").alias("positive_score"), "negative_score")
