"""Column expressions for parsing feed responses and snapshot files.

Everything here returns a ``Column`` made of built-in functions; nothing
runs Python per row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.schema import DECIMAL_FIELDS, PRICE, TICK_FIELDS, TICK_TYPES

# Time of day as the feed writes it: HH:mm:ss, 24-hour clock.
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

# A page body: the ticker's trade count so far and up to one page of ticks.
# A ``total`` that is a JSON string or has a fraction gives NULL.
BODY_FIELDS = "total: BIGINT, data: ARRAY<STRING>"

# Every tick field read as its JSON text, converted and checked afterwards.
ELEMENT_SCHEMA = ", ".join(f"{name} STRING" for name in TICK_FIELDS)

# The same fields read as the JSON types that the feed uses; prices are floating-point numbers there.
TYPED_ELEMENT = ", ".join(f"{name} {'DOUBLE' if name in DECIMAL_FIELDS else TICK_TYPES[name].simpleString()}" for name in TICK_FIELDS)

# Below this, a floating-point number tells apart all prices with two decimals.
EXACT_BELOW = 1e13

# White space stripped from watchlist lines and ticker codes: Unicode white
# space plus the ASCII separators and NEL that Python's str.strip() removes.
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with further ``columns`` that are costly to compute and used several times.

    A filter on columns of a plain ``select`` moves before it and computes
    them a second time; filters stay behind a generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))


def body_struct(body: Column | str, fields: str = BODY_FIELDS) -> Column:
    """Parse a response body; ``page_of``, ``is_object`` and ``is_valid_body`` read the result.

    Bodies that are not JSON objects (HTML error pages, truncated text) give
    NULL fields. The body is parsed as the only element of a list that another
    field follows: text after the body's JSON breaks the list or adds to it,
    and ``whole`` is only reached, and true, behind it.
    """
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(_listed(body), f"page ARRAY<STRUCT<{fields}>>, whole BOOLEAN", {"allowSingleQuotes": "false"})


def _listed(body: Column) -> Column:
    return F.concat(F.lit('{"page":['), body, F.lit('],"whole":true}'))


def page_of(parsed: Column) -> Column:
    """The fields of a parsed body."""
    return F.get(parsed["page"], F.lit(0))


def is_object(parsed: Column) -> Column:
    """True when the body is one JSON object and nothing else."""
    return F.coalesce(parsed["whole"] & (F.size(parsed["page"]) == 1) & page_of(parsed).isNotNull(), F.lit(False))


def is_valid_body(parsed: Column) -> Column:
    """True when the body is a JSON object with an integer total and a data array."""
    return is_object(parsed) & page_of(parsed)["total"].isNotNull() & page_of(parsed)["data"].isNotNull()


def tick_strings(element: Column) -> Column:
    """The ten fields of a tick's JSON text, as text. NULL when the side ``a``
    is missing, which differs from a side that is null."""
    return F.when(element.rlike(r'"a"\s*:'), F.from_json(element, ELEMENT_SCHEMA))


def with_tick_strings(df: DataFrame) -> DataFrame:
    """Add ``ticks``: the elements of the valid page in ``body``, each as ``tick_strings`` gives it.

    A page whose elements all have all ten fields is read in one pass. Any
    other is read element by element, because only an element's own text tells
    a missing side from a null one or holds what is no tick.
    """
    whole = page_of(body_struct("body", f"data: ARRAY<STRUCT<{ELEMENT_SCHEMA}>>"))["data"]
    read = computed_once(df, ticks=whole)
    full = F.forall("ticks", lambda tick: reduce(and_, [tick[name].isNotNull() for name in TICK_FIELDS]))
    single = F.transform(page_of(body_struct("body"))["data"], tick_strings)
    return read.withColumn("ticks", F.when(full, F.col("ticks")).otherwise(single))


def with_response(df: DataFrame) -> DataFrame:
    """Add what the response in ``body`` says: ``valid``, ``total``, its typed elements ``data`` and the positions of those ``rejected``.

    A body is read once if it holds nothing but whole ticks whose fields have
    the feed's JSON types and whose prices have at most two decimals. Any other
    is read again as text, which tells what is a tick.
    """
    typed = f"page ARRAY<STRUCT<total: BIGINT, data: ARRAY<STRUCT<{TYPED_ELEMENT}>>>>, whole BOOLEAN, _corrupt_record STRING"
    read = computed_once(df, _typed=F.from_json(_listed(F.col("body")), typed, {"allowSingleQuotes": "false"}))
    parsed, text = F.col("_typed"), body_struct("body")

    def is_price(number: Column) -> Column:
        return (F.rint(number * 100) / 100 == number) & (F.abs(number) < EXACT_BELOW)

    def is_plain(tick: Column) -> Column:
        return reduce(and_, [is_price(tick[name]) if name in DECIMAL_FIELDS else tick[name].isNotNull() for name in TICK_FIELDS])

    def typed_tick(tick: Column) -> Column:
        side = F.when(tick["a"] != "", tick["a"])
        return F.struct(*[(side if name == "a" else tick[name].cast(TICK_TYPES[name])).alias(name) for name in TICK_FIELDS])

    def response(plain: bool, valid: Column, page: Column, ticks: Column) -> Column:
        return F.struct(F.lit(plain).alias("_plain"), valid.alias("valid"), page["total"].alias("total"), ticks.alias("data"))

    plain = is_valid_body(parsed) & parsed["_corrupt_record"].isNull() & F.forall(page_of(parsed)["data"], is_plain)
    elements = F.transform(F.transform(page_of(text)["data"], tick_strings), lambda fields: F.struct(*_typed_fields(fields, ("true", "false"))))
    said = F.when(plain, response(True, F.lit(True), page_of(parsed), F.transform(page_of(parsed)["data"], typed_tick)))
    said = computed_once(read, _said=said.otherwise(response(False, is_valid_body(text), page_of(text), elements))).select(*df.columns, "_said.*")
    rejected = F.array_compact(F.transform("data", lambda tick, at: F.when(~is_tick(tick.getField), at)))
    return said.withColumn("rejected", F.when(F.col("_plain"), F.array().cast("array<int>")).otherwise(rejected)).drop("_plain")


def exact_decimal(text: Column) -> Column:
    """Text to DECIMAL(18,2), or NULL when it is not a number that fits exactly."""
    wide_value = text.try_cast("decimal(38,10)")
    value = wide_value.try_cast(PRICE)
    return F.when(wide_value == value, value)


def exact_long(text: Column) -> Column:
    """Text of an integer to BIGINT, or NULL."""
    return F.when(F.trim(text).rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def valid_time(t: Column) -> Column:
    return F.coalesce(t.rlike(TIME_PATTERN), F.lit(False))


def _typed_fields(fields: Column, boolean_words: tuple[str, str]) -> list[Column]:
    """The ten fields of a tick from their text, in order; NULL where one does not convert."""
    true_word, false_word = boolean_words
    typed = {name: exact_decimal(fields[name]) for name in DECIMAL_FIELDS}
    typed["v"] = exact_long(fields["v"])
    typed["hl"] = (
        F.when(fields["hl"] == true_word, F.lit(True))
        .when(fields["hl"] == false_word, F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )
    typed["a"] = F.when(fields["a"] != "", fields["a"])
    typed["t"] = fields["t"]
    return [typed[name].alias(name) for name in TICK_FIELDS]


def is_tick(fields: Callable[[str], Column]) -> Column:
    """True when no field but the side ``a`` is NULL; ``fields`` gives the column of a name."""
    return reduce(and_, [fields(name).isNotNull() for name in TICK_FIELDS if name != "a"])


def conform_ticks(df: DataFrame, fields: Column, boolean_words: tuple[str, str]) -> DataFrame:
    """Add the ten tick fields with their types, and ``ok``, from a struct of the fields as text.

    ``ok`` is false when a field is missing, NULL (the side ``a`` may be NULL)
    or not convertible. ``a`` is NULL for an empty side. ``boolean_words`` are
    the spellings of true and false for ``hl``.
    """
    converted = computed_once(df, **dict(zip(TICK_FIELDS, _typed_fields(fields, boolean_words))))
    # Without any fields, all of these are NULL, too.
    return converted.withColumn("ok", is_tick(F.col))


def session_date(snapshot_ts: Column | str = "snapshot_ts") -> Column:
    """Trading session of a crawl run: the date of ``snapshot_ts`` minus nine hours,
    so a run shortly after midnight belongs to the previous day's session."""
    ts = F.col(snapshot_ts) if isinstance(snapshot_ts, str) else snapshot_ts
    return F.to_date(ts - F.expr("INTERVAL 9 HOURS"))


def event_ts(session: Column | str, t: Column | str) -> Column:
    """Local wall-clock time of a trade: the session date at time of day ``t``;
    NULL when ``t`` is not a valid HH:mm:ss time or there is no session."""
    session = F.col(session) if isinstance(session, str) else session
    t = F.col(t) if isinstance(t, str) else t
    return F.when(
        valid_time(t) & session.isNotNull(),
        F.to_timestamp_ntz(F.concat_ws(" ", F.date_format(session, "yyyy-MM-dd"), t), F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def snapshot_name(snapshot_ts: Column | str = "snapshot_ts") -> Column:
    """Name of a stored snapshot: ``etl_ingest_time_yyyy_MM_dd_HH_mm_ss``."""
    ts = F.col(snapshot_ts) if isinstance(snapshot_ts, str) else snapshot_ts
    return F.concat(F.lit("etl_ingest_time_"), F.date_format(ts, "yyyy_MM_dd_HH_mm_ss"))


def snapshot_ts_from_path(path: Column | str) -> Column:
    """Run time from a snapshot directory in either stored layout:
    ``etl_ingest_time=yyyy-MM-dd_HH-mm-ss`` or ``etl_ingest_time_yyyy_MM_dd_HH_mm_ss``."""
    path = F.col(path) if isinstance(path, str) else path
    digits = F.regexp_extract(
        path,
        r"(?:^|/)etl_ingest_time[=_]([0-9]{4})[-_]([0-9]{2})[-_]([0-9]{2})_([0-9]{2})[-_]([0-9]{2})[-_]([0-9]{2})/",
        0,
    )
    compact = F.regexp_replace(digits, r"[^0-9]", "")
    return F.when(F.length(compact) == 14, F.try_to_timestamp(compact, F.lit("yyyyMMddHHmmss")).cast("timestamp_ntz"))


def csv_decimal(value: Column) -> Column:
    """A decimal as the stored CSV files write it: shortest form with at least
    one digit after the point (20400.0, -0.1, 0.0, 12.25)."""
    text = value.cast("string")
    trimmed = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(
        F.when(trimmed.contains("."), trimmed).otherwise(F.concat(trimmed, F.lit(".0")))
    )


def clean_code(code: Column) -> Column:
    """Strip leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(code, _STRIP_PATTERN, "")
