"""From the fetch log to typed ticks.

The fetch log has one row per HTTP attempt. For each crawl run
(``snapshot_ts``), ticker and page, the first attempt that returned status
200 with a valid body is the page used. Its ``data`` array holds up to 100
ticks, newest first; ``feed_pos`` numbers the ticks of one run and ticker
across pages, in page order and then array order.

Plan shape: the attempt log, one narrow row per attempt, tells which attempt
each page uses and how many ticks come before it. The page bodies are then
shuffled once, by (run, ticker, page), and only those used are parsed into
ticks, so no window ever spans a whole ticker's ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.columns import body_struct, conform_ticks, is_valid_body, page_of, with_response, with_tick_strings
from tickline.schema import PAGE_SIZE, RUN_KEY, TICK_COLUMNS, TICK_FIELDS

REQUEST_KEY = ["snapshot_ts", "ticker", "stage", "page"]
PAGE_KEY = ["snapshot_ts", "ticker", "page"]


# What the attempt log keeps of a landed row as it is.
ATTEMPT_COLUMNS = ["fetch_id", "snapshot_ts", "ticker", "stage", "page", "attempt", "http_status", "started_at", "ended_at", "landed_at"]


def attempt_log(fetch_log: DataFrame) -> DataFrame:
    """One row per distinct attempt, without the body.

    Adds ``valid`` (the body is a JSON object with an integer total and a data
    array), ``ok`` (status 200 and valid), ``error`` flag ``is_error``, the
    body's ``total`` and its number of ticks ``n_data``. The body is parsed
    before the shuffle that removes landed copies, so only narrow rows move.
    """
    parsed = body_struct("body")
    light = fetch_log.select(
        *ATTEMPT_COLUMNS,
        is_valid_body(parsed).alias("valid"),
        page_of(parsed)["total"].alias("total"),
        F.size(page_of(parsed)["data"]).alias("n_data"),
    )
    return distinct_attempts(light)


def distinct_attempts(light: DataFrame) -> DataFrame:
    """Each attempt once, with ``ok`` and ``is_error``, from rows that say what their bodies hold."""
    light = light.withColumn("ok", F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("valid"))
    light = light.withColumn("is_error", ~F.col("ok"))
    return light.dropDuplicates(["fetch_id", *REQUEST_KEY, "attempt"])


def requests(attempts: DataFrame) -> DataFrame:
    """One row per request (run, ticker, stage, page) with its retry outcome.

    ``attempts``: number of attempts; ``n_errors``; ``succeeded``;
    ``success_attempt``: lowest attempt that succeeded; ``first_status``:
    status of attempt 1; ``total``: total of the chosen attempt.
    """
    ok_attempt = F.when(F.col("ok"), F.col("attempt"))
    return attempts.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.sum(F.col("is_error").cast("long")).alias("n_errors"),
        F.max("ok").alias("succeeded"),
        F.min(ok_attempt).alias("success_attempt"),
        F.max(F.when(F.col("attempt") == 1, F.col("http_status"))).alias("first_status"),
        F.min_by(F.col("total"), ok_attempt).alias("total"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )


def probe_totals(attempts: DataFrame) -> DataFrame:
    """Each ticker's trade count per crawl run, read from its probe (page 0)."""
    ok_attempt = F.when(F.col("ok"), F.col("attempt"))
    return (
        attempts.where(F.col("stage") == "probe")
        .groupBy("snapshot_ts", "ticker")
        .agg(
            F.min_by(F.col("total"), ok_attempt).alias("total"),
            F.count(F.lit(1)).cast("int").alias("attempts"),
            F.max("ok").alias("_ok"),
        )
        .select(
            "snapshot_ts",
            "ticker",
            "total",
            "attempts",
            F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        )
    )


def pages_planned(total: F.Column) -> F.Column:
    """Pages the crawler requests for a total: ``total div 100 + 1`` when the
    total is positive (a multiple of 100 adds one empty page), else none."""
    return F.when(total > 0, (total.cast("long") / PAGE_SIZE).cast("long") + 1).otherwise(F.lit(0)).cast("int")


def plan_pages(totals: DataFrame, url_template: str) -> DataFrame:
    """Page requests for every probed ticker with ``status`` ok.

    ``url_template`` contains ``{ticker}`` and ``{page}``.
    """
    fmt = url_template.replace("%", "%%").replace("{ticker}", "%1$s").replace("{page}", "%2$d")
    planned = totals.where((F.col("status") == "ok") & (F.col("total") > 0))
    # sequence(0, n) is only built for n >= 0, so it never counts down.
    pages = planned.select(
        "snapshot_ts",
        "ticker",
        F.explode(F.sequence(F.lit(0), pages_planned(F.col("total")) - 1)).alias("page"),
    )
    return pages.select(
        "snapshot_ts", "ticker", F.col("page").cast("int").alias("page"), F.format_string(fmt, "ticker", "page").alias("url")
    )


def responses(fetch_log: DataFrame) -> DataFrame:
    """Every landed row with what its body says instead of the body, which is read only here.

    ``ticks`` holds the typed elements of a valid page, ``rejected`` the
    positions of those that are no ticks. The rows are hash-partitioned by page
    first, so a few large files still give many tasks. Persist the result:
    ``ingested_attempts`` and ``page_ticks`` both start from it.
    """
    partitions = int(fetch_log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    read = with_response(fetch_log.select(*ATTEMPT_COLUMNS, "body").repartition(partitions, *PAGE_KEY))
    page = (F.col("stage") == "page") & (F.col("http_status") == 200) & F.col("valid")
    return read.select(*ATTEMPT_COLUMNS, "valid", "total", F.size("data").alias("n_data"), F.when(page, F.col("data")).alias("ticks"), "rejected")


def ingested_attempts(read: DataFrame) -> DataFrame:
    """The attempt log of ``responses``, with the positions of rejected elements."""
    return distinct_attempts(read.drop("ticks"))


def page_ticks(read: DataFrame, chosen: DataFrame) -> DataFrame:
    """The tick table of ``responses``, from the pages that ``chosen_attempts`` names."""
    pages = _used_pages(read.where("ticks IS NOT NULL").select("fetch_id", *PAGE_KEY, "attempt", "ticks"), chosen)
    elements = pages.select(*RUN_KEY, "offset", "rejected", F.posexplode("ticks").alias("element", "tick"))
    good = elements.where(~F.array_contains("rejected", F.col("element")))
    return good.select(*RUN_KEY, (F.col("offset") + F.col("element")).cast("long").alias("feed_pos"), *[f"tick.{name}" for name in TICK_FIELDS])


def rejected_elements(chosen: DataFrame) -> DataFrame:
    """The elements of the chosen pages that are no ticks, as ``bad_pages`` takes them."""
    return chosen.select("fetch_id", *PAGE_KEY, "attempt", F.explode("rejected").alias("element"), F.lit(False).alias("ok"))


def chosen_attempts(attempts: DataFrame) -> DataFrame:
    """The attempt used for each (run, ticker, page): the valid status-200
    attempt of stage ``page`` with the lowest attempt number.

    ``offset`` is the number of elements on earlier pages of the same run and
    ticker. Only narrow rows of the attempt log are needed for both. If the log
    has ``rejected``, it is kept, with the page's number of ticks, ``n_ticks``.
    """
    known = F.col("snapshot_ts").isNotNull() & F.col("ticker").isNotNull() & F.col("page").isNotNull()
    used = attempts.where((F.col("stage") == "page") & F.col("ok") & known)
    kept = ["rejected"] if "rejected" in attempts.columns else []
    first = used.groupBy(*PAGE_KEY).agg(F.min(F.struct("attempt", "fetch_id", "n_data", *kept)).alias("first"))
    w = Window.partitionBy(*RUN_KEY).orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("first.n_data").over(w), F.lit(0)).alias("offset")
    facts = [F.col("first.rejected"), (F.col("first.n_data") - F.size("first.rejected")).alias("n_ticks")] if kept else []
    return first.select(*PAGE_KEY, "first.attempt", "first.fetch_id", offset, *facts)


def _used_pages(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``pages`` that ``chosen`` names, each once, with its columns."""
    named = chosen.withColumnsRenamed({"attempt": "_attempt", "fetch_id": "_fetch_id"})
    used = pages.join(named, PAGE_KEY).where(F.col("attempt").eqNullSafe(F.col("_attempt")) & F.col("fetch_id").eqNullSafe(F.col("_fetch_id")))
    # A response that landed twice counts once.
    copies = Window.partitionBy(*PAGE_KEY).orderBy("attempt")
    return used.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")


def page_elements(fetch_log: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per element of the pages used, with its ``feed_pos`` and its
    fields parsed as text (``fields``).

    ``feed_pos`` = number of elements on earlier pages of the same run and
    ticker + index in the page. The raw rows are hash-partitioned by page
    before their bodies are parsed, so a few large files still give many tasks.
    """
    raw = fetch_log.where((F.col("stage") == "page") & (F.col("http_status") == 200)).select("fetch_id", *PAGE_KEY, "attempt", "body")
    partitions = int(fetch_log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    once = _used_pages(raw.repartition(partitions, *PAGE_KEY), chosen_attempts(attempts))
    exploded = with_tick_strings(once).select("fetch_id", *PAGE_KEY, "attempt", "offset", F.posexplode("ticks").alias("element", "fields"))
    return exploded.withColumn("feed_pos", (F.col("offset") + F.col("element")).cast("long")).drop("offset")


def conform_elements(elements: DataFrame) -> DataFrame:
    """Type each element; ``ok`` is false for an element that cannot be a tick."""
    return conform_ticks(elements, F.col("fields"), ("true", "false")).drop("fields")


def feed_elements(fetch_log: DataFrame, attempts: DataFrame | None = None) -> DataFrame:
    """Typed elements of the pages used, good and bad, with ``ok``.

    ``attempts`` is the log's attempt log, if the caller has it already.
    """
    if attempts is None:
        attempts = attempt_log(fetch_log.where((F.col("stage") == "page") & (F.col("http_status") == 200)))
    return conform_elements(page_elements(fetch_log, attempts))


def feed_ticks(fetch_log: DataFrame) -> DataFrame:
    """The tick table: one row per good element of the chosen pages."""
    return feed_elements(fetch_log).where(F.col("ok")).select(*TICK_COLUMNS)


def bad_pages(fetch_log: DataFrame, elements: DataFrame | None = None, attempts: DataFrame | None = None) -> DataFrame:
    """Every response and element that cannot become a typed tick, with a reason.

    ``invalid_body``: a status-200 attempt whose body is not a JSON object
    with an integer total and a data array (``element`` NULL).
    ``bad_tick``: an element of a chosen page that fails conversion.
    """
    if attempts is None:
        attempts = attempt_log(fetch_log.where(F.col("http_status") == 200))
    invalid = (
        attempts.where((F.col("http_status") == 200) & ~F.col("valid"))
        .dropDuplicates(["fetch_id"])
        .select(
            "fetch_id", "snapshot_ts", "ticker", "stage", "page", "attempt",
            F.lit("invalid_body").alias("reason"), F.lit(None).cast("int").alias("element"),
        )
    )
    if elements is None:
        elements = feed_elements(fetch_log)
    bad = elements.where(~F.col("ok")).select(
        "fetch_id", "snapshot_ts", "ticker", F.lit("page").alias("stage"), "page", "attempt",
        F.lit("bad_tick").alias("reason"), F.col("element").cast("int").alias("element"),
    )
    return invalid.unionByName(bad)
