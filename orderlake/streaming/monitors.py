"""Streaming monitors for incoming order messages and assistant replies.

Rows are aggregated by event time, and late data always updates its original window. There is therefore
no watermark; the state holds every ID seen and one set of aggregates per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.assistant.replies import VERDICTS, with_verdict
from orderlake.functions.dates import utc_day, utc_hour
from orderlake.functions.measures import late_delivery_pct
from orderlake.operators.cleaning import CRITICAL_FIELDS, is_late, is_rejected
from orderlake.operators.extraction import extract_from_notes, get_order_fields
from orderlake.sources.tables import Table
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.runner import start_overwrite_stream, deduplicate_by_id

DAILY_KPIS = Table(
    "gold.daily_note_kpis",
    "day date, notes bigint, total_orders bigint, rejected bigint, late_delivery_pct double, "
    "avg_customer_rating double",
)
REPLY_OUTCOMES = Table(
    "gold.hourly_reply_outcomes",
    "hour_start timestamp, accepted bigint, no_sql bigint, not_allowed bigint",
)


def track_daily_kpis(
    warehouse: Warehouse, notes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain message volume, reject count, late delivery percentage and average rating per UTC day."""
    fields = get_order_fields(*CRITICAL_FIELDS, "delay_days", "rating")
    is_clean = ~is_rejected()
    outcomes_df = extract_from_notes(
        notes.filter(F.isnotnull("sent_at")), fields
    ).select(
        "note_id",
        utc_day("sent_at").alias("day"),
        is_clean.alias("is_clean"),
        F.when(is_clean, is_late(F.col("delay_days"))).alias("is_late_delivery"),
        F.when(is_clean, F.col("rating")).alias("rating"),
    )
    daily_kpis_df = (
        deduplicate_by_id(outcomes_df, "note_id")
        .groupBy("day")
        .agg(
            F.count("*").alias("notes"),
            F.count_if("is_clean").alias("total_orders"),
            F.count_if(~F.col("is_clean")).alias("rejected"),
            late_delivery_pct(),
            F.avg("rating").alias("avg_customer_rating"),
        )
    )
    return start_overwrite_stream(warehouse, DAILY_KPIS, daily_kpis_df, every)


def track_reply_outcomes(
    warehouse: Warehouse, replies: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain reply counts by verdict per UTC hour."""
    outcomes_df = with_verdict(replies.filter(F.isnotnull("asked_at"))).select(
        "reply_id", utc_hour("asked_at").alias("hour_start"), "verdict"
    )
    verdict_counts = [
        F.count_if(F.col("verdict") == verdict).alias(verdict) for verdict in VERDICTS
    ]
    hourly_counts_df = (
        deduplicate_by_id(outcomes_df, "reply_id")
        .groupBy("hour_start")
        .agg(*verdict_counts)
    )
    return start_overwrite_stream(warehouse, REPLY_OUTCOMES, hourly_counts_df, every)
