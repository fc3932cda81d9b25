"""Ranked search for words over an index stratified by document length.

Documents whose length gives the same normaliser ``m`` form a stratum. Within
one, a term's share of a score, its impact, depends only on how often the
document holds it, so impacts are computed once for each such count. The
largest impacts of a query's terms bound the scores of a whole stratum. Strata
are visited from the highest bound down, until no document in the next one
can reach the best found so far. The scores are BM25 in whole numbers.
"""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tickline.llm.rows import map_texts
from tickline.session import ship_package, work_dir

#: Letters and digits of ASCII in lower case, blanks for all else in ASCII; other characters stay.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b) in string.ascii_letters + string.digits else 32 for b in range(256))
#: Postings of documents that a task holds while all queries pass.
POSTINGS_AT_ONCE = 1 << 19
#: Rows of the index that are read at once.
ROWS_AT_ONCE = 512
#: Pairs of a query and a term in one pass over the index; more take further passes.
QUERY_TERMS_AT_ONCE = 1 << 18
#: Postings in a file of the index.
POSTINGS_IN_FILE = 1 << 22
#: Documents in the strata that a query visits first; each further visit takes four times as many.
FIRST_VISIT = 256


def count_terms(rows: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns, ``n`` terms with repeats, the distinct ``terms``, parted by blanks, and their ``counts``."""

    def build():
        def count(text: str) -> tuple:
            found = Counter(text.encode().translate(TERM_BYTES).split())
            return found.total(), b" ".join(found), list(found.values())

        return lambda texts: [*map(count, texts)]

    return map_texts(rows, text, build, "n long, terms string, counts array<int>", keep)


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the index of all documents that have a key and a term, and return it.

    One row per document: the key, its normaliser ``m`` and its postings,
    ``terms`` (parted by blanks) and ``counts``. Rows are laid out by ``m``; a
    stratum that holds a large share of all postings spans several files.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "terms")
    count_terms(docs.filter(F.col(key).isNotNull()), text, (key,)).filter("n > 0").write.parquet(path)
    counted = spark.read.parquet(path)
    size = counted.agg(F.count("*").alias("docs"), F.sum("n").alias("terms"), F.sum(F.size("counts")).alias("postings")).first()
    strata = counted.select(key, F.expr(f"50 + (50 * n * {size['docs']}L) div {size['terms'] or 1}L").alias("m"), "terms", "counts")
    # Files take equal numbers of postings in the order of m; the table of strata is as long as texts differ in length.
    lengths = strata.groupBy("m").agg(F.sum(F.size("counts")).alias("_size"))
    lengths = lengths.withColumn("_before", F.coalesce(F.sum("_size").over(Window.orderBy("m").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = F.pmod(F.xxhash64(key), F.lit(1 << 20)) / (1 << 20)
    laid = strata.join(lengths, "m").withColumn("_file", F.floor((F.col("_before") + within * F.col("_size")) / POSTINGS_IN_FILE))
    path = work_dir(spark, "strata")
    files = 1 + (size["postings"] or 0) // POSTINGS_IN_FILE
    laid.repartition(files, "_file").sortWithinPartitions("m").select(strata.columns).write.parquet(path)
    return spark.read.parquet(path)


def weight(docs: int, holding: Column) -> Column:
    """A term's weight, from the number of all documents and of those that hold it."""
    return F.floor(1000 * F.log((F.lit(2.0 * docs) + 2) / (2 * holding + 1)))


class Strata:
    """Documents of an index, their postings by term, and the largest impact of every term in every stratum."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, terms: int):
        order = np.argsort(m, kind="stable")
        place = np.empty(len(m), np.int64)
        place[order] = np.arange(len(m))
        self.ids, m = ids[order], m[order]
        new = np.flatnonzero(np.append(True, m[1:] != m[:-1]))
        self.sizes = np.diff(np.append(new, len(m)))
        self.stratum = np.repeat(np.arange(len(new)), self.sizes)
        doc = place[doc]
        order = np.lexsort((doc, term))
        self.doc, term, tf = doc[order], term[order], tf[order].astype(np.int64)
        span = int(tf.max(initial=0)) + 1
        pairs, back = np.unique(self.stratum[self.doc] * span + tf, return_inverse=True)
        once = pairs % span
        self.impact = (1_000_000_000 * once // (1000 * once + 20 * m[new][pairs // span]))[back]
        cell = term * len(new) + self.stratum[self.doc]
        starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else cell
        self.most = np.maximum.reduceat(self.impact, starts) if len(cell) else self.impact
        self.most_in = cell[starts] % len(new)
        self.postings_of = np.searchsorted(term, np.arange(terms + 1))
        self.strata_of = np.searchsorted(cell[starts] // len(new), np.arange(terms + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best scores and ids among ``best``, found earlier, and the documents held here."""
        bounds = np.zeros(len(self.sizes), np.int64)
        for t, w in zip(terms, weights):
            own = slice(self.strata_of[t], self.strata_of[t + 1])
            bounds[self.most_in[own]] += w * self.most[own]
        order = np.argsort(-bounds, kind="stable")
        docs_to = np.cumsum(self.sizes[order])
        start, visit = 0, FIRST_VISIT
        while True:
            floor = max(1, best[0][-1] if len(best[0]) == k else 1)
            live = np.searchsorted(-bounds[order], -floor, side="right")
            if start >= live:
                return best
            end = min(live, np.searchsorted(docs_to, (docs_to[start - 1] if start else 0) + visit) + 1)
            visited = np.zeros(len(bounds), bool)
            visited[order[start:end]] = True
            scores = np.zeros(len(self.ids), np.int64)
            for t, w in zip(terms, weights):
                own = slice(self.postings_of[t], self.postings_of[t + 1])
                scores[self.doc[own]] += w * self.impact[own]
            scores[~visited[self.stratum]] = 0
            found = np.flatnonzero(scores >= floor)
            if len(found) > k:
                found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
            points, ids = np.append(best[0], scores[found]), np.append(best[1], self.ids[found])
            first = np.lexsort((ids, -points))[:k]
            best = points[first], ids[first]
            start, visit = end, 4 * visit


def _search(names: pa.Array, vocabulary: pa.Array, queries: list[tuple[np.ndarray, np.ndarray]], k: int, key: str, item: str):
    def run(batches):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        held, postings = [], 0

        def visit() -> None:
            ids, m, docs, terms, counts = (np.concatenate(c) for c in zip(*held))
            strata = Strata(ids, m, docs, terms, counts, len(vocabulary))
            for number, (own, weights) in enumerate(queries):
                best[number] = strata.search(own, weights, k, best[number])

        rows = 0
        for batch in (whole.slice(start, ROWS_AT_ONCE) for whole in batches for start in range(0, whole.num_rows, ROWS_AT_ONCE)):
            ids, m = (batch.column(c).to_numpy(zero_copy_only=False) for c in (key, "m"))
            sizes = batch.column("counts").value_lengths().to_numpy(zero_copy_only=False)
            known = pc.index_in(pc.split_pattern(batch.column("terms"), " ").flatten(), value_set=vocabulary)
            asked = known.is_valid().to_numpy(zero_copy_only=False)
            terms = known.fill_null(0).to_numpy(zero_copy_only=False)[asked].astype(np.int64)
            counts = batch.column("counts").flatten().to_numpy(zero_copy_only=False)[asked]
            held.append((ids, m, np.repeat(np.arange(rows, rows + len(ids)), sizes)[asked], terms, counts))
            rows, postings = rows + len(ids), postings + len(terms)
            if postings >= POSTINGS_AT_ONCE:
                visit()
                held, postings, rows = [], 0, 0
        if rows:
            visit()
        for number, (scores, ids) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([names.take(pa.array([number] * len(ids))), pa.array(ids), pa.array(scores)], [item, key, "score"])

    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents that match each item best: the item, ``rank`` from 1, the key and ``score``.

    Keys are whole numbers. Only scores above 0 count; ties go to the smaller
    key. Documents without a key or without terms take no part, also not in
    the counts behind the weights. Rows of ``docs`` with equal keys are ranked
    each for itself. Rows of ``items`` with one id, which may be null, are one
    item; an item without known terms has no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    index = build_index(docs.withColumn(key, F.col(key).cast("long")), key, text)
    total = index.count()
    asked = count_terms(items, item_text, (item,)).filter("n > 0").select(item, F.explode(F.split("terms", " ")).alias("term")).distinct()
    passes = max(1, -(-asked.count() // QUERY_TERMS_AT_ONCE))
    schema = StructType([items.schema[item], StructField(key, LongType()), StructField("score", LongType())])
    found = spark.createDataFrame([], schema)
    for number in range(passes):
        own = asked.filter(F.pmod(F.xxhash64(item), F.lit(passes)) == number).toArrow()
        terms = spark.createDataFrame([(t,) for t in own["term"].unique().to_pylist()], "term string")
        holding = index.select(F.explode(F.split("terms", " ")).alias("term")).join(F.broadcast(terms), "term", "left_semi").groupBy("term").agg(F.count("*").alias("n"))
        weights = holding.select("term", weight(total, F.col("n")).alias("w")).filter("w > 0").toArrow()
        names = own[item].combine_chunks()
        whose = names.dictionary_encode(null_encoding="encode")
        vocabulary = weights["term"].combine_chunks()
        position = pc.index_in(own["term"].combine_chunks(), value_set=vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)
        of = whose.indices.to_numpy(zero_copy_only=False)
        known = np.flatnonzero(position >= 0)
        known = known[np.argsort(of[known], kind="stable")]
        parts = np.split(position[known], np.searchsorted(of[known], np.arange(1, len(whose.dictionary))))
        each = weights["w"].to_numpy()
        queries = [(p, each[p]) for p in parts]
        found = found.union(index.mapInArrow(_search(whose.dictionary, vocabulary, queries, k, key, item), schema))
    order = F.desc("score"), F.col(key)
    # Every task of the search gives k rows an item: they are merged in two steps.
    near = Window.partitionBy(item, F.pmod(F.xxhash64(key), F.lit(64))).orderBy(*order)
    near_best = found.withColumn("rank", F.row_number().over(near)).filter(F.col("rank") <= k)
    ranked = near_best.withColumn("rank", F.row_number().over(Window.partitionBy(item).orderBy(*order)).cast(IntegerType())).filter(F.col("rank") <= k)
    return ranked.select(item, "rank", key, "score")
