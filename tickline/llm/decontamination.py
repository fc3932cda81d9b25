"""Benchmark passages in training texts, found with a positional inverted index.

The index is a table of postings: a term, the document row and the position.
It holds the terms that the benchmark uses, written once to the shared folder.
A phrase is looked up from its rarest term: that term's postings, moved back
by its offset, are the possible starts; they are intersected with the moved
postings of the second rarest term, and what is left with those of all
others. All steps are Spark SQL operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.rows import ROW_ID, numbered
from tickline.session import ensure_checkpoint_dir, work_dir

#: What parts words, once A-Z are in lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a phrase; shorter items are one phrase.
WINDOW = 13
#: Most rows of one or two short columns that are broadcast; larger tables are shuffled.
BROADCAST_ROWS = 2_000_000
#: Stands after the last word of every document.
END = ""


def words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS, -1), "")


def only(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """The rows whose key is in ``keys``, which are broadcast only if they are few."""
    keys = keys.select(on).distinct().checkpoint()
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys, on, "left_semi")


def build_index(docs: DataFrame, terms: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings ``term``, ``row``, ``pos`` and the row's key, for the given ``term``s and each document's end."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), docs[key].alias("_key"), words(docs[text]).alias("_words"))
    postings = numbered.select("row", "_key", F.posexplode(F.concat("_words", F.array(F.lit(END)))).alias("pos", "term"))
    path = work_dir(spark, "postings")
    only(postings, terms.union(spark.createDataFrame([(END,)], terms.schema)), "term").write.parquet(path)
    return spark.read.parquet(path)


def phrases_of(items: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Every ``window`` consecutive words of each item, as ``item`` and ``phrase`` (an array of words)."""
    listed = items.select(F.col(item).cast("string").alias("item"), words(F.col(text)).alias("w")).filter("item is not null and size(w) > 0")
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1))))
    return listed.select("item", "w", starts.alias("s")).select("item", F.slice("w", F.col("s"), F.lit(window)).alias("phrase")).distinct()


def by_rarity(index: DataFrame, terms: DataFrame) -> DataFrame:
    """``terms`` (with columns ``of``, ``offset``, ``term``) as one array for each ``of``, the rarest in the index first."""
    counts = index.groupBy("term").agg(F.count("*").alias("n")).checkpoint()
    # Common terms stand in many phrases, which then needn't meet in one task.
    ranked = terms.join(F.broadcast(counts) if counts.count() <= BROADCAST_ROWS else counts, "term", "left").groupBy("of")
    return ranked.agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term"))).alias("plan"))


def phrase_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Where the phrases (``of``, ``phrase``) stand in the indexed texts: ``of``, ``row``, ``start``, ``width``."""
    terms = phrases.select("of", F.posexplode("phrase").alias("offset", "term"))
    plans = by_rarity(index, terms).checkpoint()
    rarest = plans.select("of", "plan", F.col("plan")[0].alias("t")).select("of", "plan", "t.term", "t.offset")
    found = only(index, rarest, "term").join(rarest, "term").select("of", "plan", "row", (F.col("pos") - F.col("offset")).alias("start"))
    found = found.filter("start >= 0")
    second = plans.filter("size(plan) > 1").select(F.col("plan")[1]["term"].alias("term"))
    moved = found.select("*", F.try_element_at("plan", F.lit(2)).alias("t")).select("of", "plan", "row", "start", "t.term", (F.col("start") + F.col("t.offset")).alias("pos"))
    pairs = moved.join(only(index, second, "term").select("row", "pos", "term"), ["row", "pos", "term"], "left_semi")
    found = pairs.select("of", "plan", "row", "start").union(found.filter("size(plan) = 1")).checkpoint()
    short = found.filter("size(plan) <= 2")
    others = found.filter("size(plan) > 2").select("of", "row", "start", F.size("plan").alias("width"), F.explode(F.slice("plan", F.lit(3), F.size("plan"))).alias("t"))
    others = others.select("of", "row", "start", "width", "t.term", (F.col("start") + F.col("t.offset")).alias("pos"))
    whole = others.join(only(index, found, "row").select("row", "pos", "term"), ["row", "pos", "term"]).groupBy("of", "row", "start", "width").count()
    return whole.filter("count = width - 2").drop("count").union(short.select("of", "row", "start", F.size("plan").alias("width")))


def proximity_matches(index: DataFrame, items: DataFrame, within: int = 50, rarest: int = 4, item: str = "item_id", text: str = "text") -> DataFrame:
    """``item``, ``row`` and ``pos`` where the item's rarest terms all stand within ``within`` words of its very rarest, in any order."""
    terms = items.select(F.col(item).cast("string").alias("of"), F.explode(F.array_distinct(words(F.col(text)))).alias("term")).filter("of is not null")
    plans = by_rarity(index, terms.distinct().withColumn("offset", F.lit(0))).select("of", F.slice("plan", 1, rarest).alias("plan")).checkpoint()
    first = plans.select("of", "plan", F.col("plan")[0]["term"].alias("term"))
    near = only(index, first, "term").join(first, "term").select("of", "row", "pos", F.size("plan").alias("n"), F.explode("plan").alias("t"))
    reach = F.explode(F.sequence(F.floor((F.col("pos") - within) / within), F.floor((F.col("pos") + within) / within)))
    near = near.select("of", "row", "pos", "n", "t.term", reach.alias("part"))
    rare = only(index, plans.select(F.explode("plan").alias("t")).select("t.term"), "term")
    others = rare.select("row", "term", F.col("pos").alias("at"), F.floor(F.col("pos") / within).alias("part"))
    close = near.join(others, ["row", "term", "part"]).filter(F.abs(F.col("at") - F.col("pos")) <= within)
    met = close.groupBy("of", "row", "pos", "n").agg(F.count_distinct("term").alias("met")).filter("met = n")
    return met.select(F.col("of").alias("item"), "row", "pos")


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per row of ``docs`` its key, ``n_words``, ``n_hit``, ``items`` (sorted as strings) and ``contaminated``.

    A word is hit if it stands in an occurrence of ``window`` consecutive
    words of an item, or of a whole shorter item. A text is contaminated if
    at least one word in twenty is hit. Null and empty texts have no words;
    items without id or words take no part, repeated ones count once;
    repeated rows of ``docs`` stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    owned = phrases_of(items, item, item_text, window).checkpoint()
    phrases = owned.select("phrase").distinct().select(F.monotonically_increasing_id().alias("of"), "phrase").checkpoint()
    index = build_index(docs, phrases.select(F.explode("phrase").alias("term")).distinct(), key, text)
    found = phrase_matches(index, phrases).checkpoint()
    places = found.select("row", F.explode(F.sequence("start", F.col("start") + F.col("width") - 1)).alias("pos")).distinct()
    hits = places.groupBy("row").agg(F.count("*").alias("n_hit"))
    named = found.select("of", "row").distinct().join(phrases, "of").join(owned, "phrase").select("row", "item").distinct()
    named = named.groupBy("row").agg(F.array_sort(F.collect_list("item")).alias("items"))
    ends = index.filter(F.col("term") == END).select("row", F.col("_key").alias(key), F.col("pos").cast("long").alias("n_words"))
    marked = ends.join(hits.join(named, "row"), "row", "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return marked.select(
        key,
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that aren't contaminated by ``items``, each judged by its own text, with the same columns."""
    rows = numbered(docs)
    found = contamination(rows, items, ROW_ID, text).filter("contaminated").select(ROW_ID)
    return rows.join(found, ROW_ID, "left_anti").select(docs.columns)
