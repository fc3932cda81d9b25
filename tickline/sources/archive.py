"""Reading stored CSV snapshots into the tick table.

Earlier crawler versions stored one CSV file per run and ticker, in one of two
directory layouts (``etl_ingest_time=yyyy-MM-dd_HH-mm-ss`` and
``etl_ingest_time_yyyy_MM_dd_HH_mm_ss``), newest trade first, without a
position column. The files arrive as a table of lines (path, line number,
text), so the position of a row is its line number and every line is parsed
independently: no file is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.columns import computed_once, conform_ticks, snapshot_ts_from_path, valid_time
from tickline.schema import TICK_COLUMNS, TICK_FIELDS

HEADER = ",".join(TICK_FIELDS)


TICKER_IN_PATH = r"(?:^|/)data_([^/]+)\.csv$"


def snapshot_file_key(path: str) -> list[F.Column]:
    """Run time and ticker from a snapshot file's path; both NULL if it fits neither layout."""
    return fitting_key(snapshot_ts_from_path(path), F.regexp_extract(path, TICKER_IN_PATH, 1))


def fitting_key(snapshot: F.Column, ticker: F.Column) -> list[F.Column]:
    """``snapshot_ts`` and ``ticker``, both NULL unless both were found in the path."""
    fits = snapshot.isNotNull() & (ticker != "")
    return [F.when(fits, snapshot).alias("snapshot_ts"), F.when(fits, ticker).alias("ticker")]


def parse_archive_lines(lines: DataFrame) -> DataFrame:
    """Parse every data line; ``ok`` marks lines that become ticks and
    ``reason`` says why the others do not.

    Copies of a line (same path and line number) count once. One trailing
    carriage return is ignored. A line is a tick when it has exactly ten
    fields that convert to the tick types and ``t`` is an HH:mm:ss time.
    """
    # Copies are removed first; the shuffle that does it also spreads the
    # parsing below over all tasks, whatever the layout of the input files.
    lines = lines.where(F.col("line_no") > 1).dropDuplicates(["path", "line_no"])
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    cut = computed_once(lines, _snapshot=snapshot_ts_from_path("path"), _ticker=F.regexp_extract("path", TICKER_IN_PATH, 1), _parts=F.split(text, ",", -1))
    fields = F.struct(*[F.get("_parts", F.lit(i)).alias(name) for i, name in enumerate(TICK_FIELDS)])
    parsed = conform_ticks(cut, fields, ("True", "False")).select("*", *fitting_key(F.col("_snapshot"), F.col("_ticker")))
    reason = (
        F.when(F.col("ticker").isNull(), F.lit("bad_path"))
        .when(F.size("_parts") != len(TICK_FIELDS), F.lit("field_count"))
        .when(~F.col("ok"), F.lit("bad_value"))
        .when(~valid_time(F.col("t")), F.lit("bad_time"))
    )
    return parsed.select(
        "path",
        F.col("line_no").cast("int").alias("line_no"),
        "snapshot_ts",
        "ticker",
        (F.col("line_no") - 2).cast("long").alias("feed_pos"),
        *TICK_FIELDS,
        reason.alias("reason"),
    ).withColumn("ok", F.col("reason").isNull())


def archive_ticks(lines: DataFrame) -> DataFrame:
    """The tick table of the stored snapshots."""
    return parse_archive_lines(lines).where(F.col("ok")).select(*TICK_COLUMNS)


def archive_rejects(lines: DataFrame) -> DataFrame:
    """Malformed lines with path, line number and reason."""
    return parse_archive_lines(lines).where(~F.col("ok")).select("path", "line_no", "reason")


def archive_layout(path: F.Column) -> F.Column:
    """``hive`` for ``etl_ingest_time=...`` directories, else ``flat``."""
    return F.when(path.contains("etl_ingest_time="), F.lit("hive")).otherwise(F.lit("flat"))
