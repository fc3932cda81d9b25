"""A fetch log without the bodies whose content the tick table holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.functions.columns import body_struct, conform_ticks, is_valid_body, page_of, tick_strings
from tickline.operators.feed import attempt_log
from tickline.schema import FETCH_LOG_COLUMNS, RUN_KEY, TICK_FIELDS

#: What is known of a body after it is dropped.
BODY_FACTS = ["valid", "total", "n_elements", "body_bytes"]


def is_slim(log: DataFrame) -> bool:
    return set(BODY_FACTS) <= set(log.columns)


def slim_log(log: DataFrame, ticks: DataFrame) -> DataFrame:
    """One row per attempt with the facts about its body, and the body itself only where it is still needed.

    A body of status 200 stays if it is not valid, or if one of its elements
    is no tick or none of ``ticks`` of its run and ticker. That includes
    probes, whose ticks may be all that is left of a page that never came.
    ``log`` may be a slim log already: facts of dropped bodies are kept.
    """
    once = log.dropDuplicates(["fetch_id"])
    parsed = body_struct("body")
    facts = {"valid": F.coalesce(F.col("http_status") == 200, F.lit(False)) & is_valid_body(F.col("j"))}
    facts["total"] = F.when(facts["valid"], page_of(F.col("j"))["total"])
    facts["n_elements"] = F.when(facts["valid"], F.size(page_of(F.col("j"))["data"]))
    facts["body_bytes"] = F.octet_length("body").cast("long")
    if is_slim(log):
        facts = {name: F.when(F.col("body").isNull(), F.col(name)).otherwise(fact) for name, fact in facts.items()}
    rows = once.withColumn("j", parsed).withColumns(facts)

    elements = rows.where("valid AND body IS NOT NULL").select("fetch_id", *RUN_KEY, F.explode(F.transform(page_of(F.col("j"))["data"], tick_strings)).alias("fields"))
    typed = conform_ticks(elements, F.col("fields"), ("true", "false")).drop("fields")
    stored = ticks.select(*RUN_KEY, *TICK_FIELDS).distinct()
    same = [typed[c].eqNullSafe(stored[c]) if c == "a" else typed[c] == stored[c] for c in [*RUN_KEY, *TICK_FIELDS]]
    missing = typed.where("ok").join(stored, same, "left_anti").select("fetch_id").union(typed.where("NOT ok").select("fetch_id")).distinct()
    needed = rows.join(missing.withColumn("lacking", F.lit(True)), "fetch_id", "left")
    keep = (F.col("http_status") == 200) & (~F.col("valid") | F.col("lacking"))
    names = [c for c in FETCH_LOG_COLUMNS if c != "body"]
    return needed.select(*names, *BODY_FACTS, F.when(keep, F.col("body")).alias("body"))


def attempts_of(log: DataFrame) -> DataFrame:
    """The attempt log of a slim log or a full one. Error counts, retry outcomes and the manifest are made from it."""
    if not is_slim(log):
        return attempt_log(log)
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("valid")
    narrow = ["fetch_id", "snapshot_ts", "ticker", "stage", "page", "attempt", "http_status", "started_at", "ended_at", "landed_at"]
    return log.select(*narrow, "valid", "total", F.col("n_elements").alias("n_data"), ok.alias("ok"), (~ok).alias("is_error"))
