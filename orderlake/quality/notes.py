"""Data quality checks for field extraction: coverage, ambiguous matches and sampling for manual review.

Messages are delivered at least once. Every check parses the text first and deduplicates afterwards,
once each row has been reduced to a few values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import month_start, utc_day
from orderlake.functions.measures import percent
from orderlake.functions.text import ascii_lower
from orderlake.operators.cleaning import CRITICAL_FIELDS, rejection_reasons
from orderlake.operators.columns import ensure_min_partitions
from orderlake.operators.extraction import (
    ORDER_FIELDS,
    Field,
    extract_from_notes,
    get_order_fields,
    normalise_text,
)
from orderlake.sources.datasets import ORDER_NOTES

VALUE_FIELDS = tuple(field for field in ORDER_FIELDS if field.data_type != "boolean")

# Fields that can appear more than once in a message, e.g. in a second shipment leg or a remark.
REPEATABLE_FIELDS = tuple(
    get_order_fields(
        "order_date", "shipment_date", "transport_mode", "delay_days", "max_rating"
    )
)

# The anchor phrase that precedes each field's value, whether or not the field's pattern matches.
FIELD_ANCHORS = {
    "city": "customer from",
    "vehicle_color": "order for",
    "transport_mode": "dispatch via",
    "delay_days": "delay of",
}


def monthly_coverage(
    notes: DataFrame, fields: Sequence[Field] = VALUE_FIELDS
) -> DataFrame:
    """Compute extraction coverage per UTC month and field, counting notes with no match or an unparseable one."""

    def is_parseable(field: Field) -> Column:
        match = F.col(field.name)
        return F.when(match != "", field.parse(match).isNotNull()).alias(field.name)

    def count_field_outcomes(field: Field) -> Column:
        return F.struct(
            F.lit(field.name).alias("field"),
            F.count("*").alias("notes"),
            F.count_if(F.isnull(field.name)).alias("unmatched"),
            F.count_if(~F.col(field.name)).alias("invalid"),
        )

    valid_count = F.col("notes") - F.col("unmatched") - F.col("invalid")
    return (
        notes.select(
            "note_id",
            month_start(utc_day("sent_at")).alias("sent_month"),
            normalise_text("record").alias("text"),
        )
        .withColumns({field.name: field.first_match(F.col("text")) for field in fields})
        .select("note_id", "sent_month", *map(is_parseable, fields))
        .distinct()
        .groupBy("sent_month")
        .agg(F.array(*map(count_field_outcomes, fields)).alias("tallies"))
        .select("sent_month", F.inline("tallies"))
        .withColumn("coverage_pct", percent(valid_count, "notes"))
    )


def find_conflicting_matches(
    notes: DataFrame, fields: Sequence[Field] = REPEATABLE_FIELDS
) -> DataFrame:
    """Return each note and field for which the pattern matches at least two distinct strings."""
    field_matches = [
        F.struct(
            F.lit(field.name).alias("field"),
            field.all_matches(F.col("text")).alias("texts"),
        )
        for field in fields
    ]
    return (
        notes.withColumn("text", normalise_text("record"))
        .select("note_id", F.inline(F.array(*field_matches)))
        .filter(F.size(F.array_distinct("texts")) > 1)
        .select(
            "note_id",
            "field",
            F.size("texts").alias("matches"),
            F.element_at("texts", 1).alias("first_text"),
            F.element_at("texts", -1).alias("last_text"),
        )
        .distinct()
    )


def count_unmatched_phrases(notes: DataFrame) -> DataFrame:
    """Count the notes that a field's pattern does not match, grouped by the two words after its anchor phrase."""

    def extract_unmatched_phrase(field: Field) -> Column:
        phrase = F.regexp_extract(
            "text", rf"\Q{FIELD_ANCHORS[field.name]}\E ?([^ ]*(?: [^ ]+)?)", 1
        )
        return F.struct(
            F.lit(field.name).alias("field"),
            F.when(~field.matches(F.col("text")), phrase).alias("words"),
        )

    return (
        notes.withColumn("text", normalise_text("record"))
        .select(
            "note_id",
            F.inline(
                F.array(
                    *map(extract_unmatched_phrase, get_order_fields(*FIELD_ANCHORS))
                )
            ),
        )
        .filter(F.col("words").isNotNull())
        .select(
            "note_id",
            "field",
            F.regexp_replace(ascii_lower("words"), "[0-9]+", "#").alias("wording"),
        )
        .distinct()
        .groupBy("field", "wording")
        .agg(F.count("*").alias("notes"), F.min("note_id").alias("example_note_id"))
    )


def sample_by_outcome(
    notes: DataFrame, samples_per_outcome: int = 50, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of up to `samples_per_outcome` notes for `accepted` and each rejection reason.

    Notes are ranked by a seeded hash of their id, and the lowest hashes are selected. Spark applies the
    limit within each task before the shuffle, and the text is joined back only for the sampled notes.
    """
    reasons = [
        F.when(condition, reason) for reason, condition in rejection_reasons().items()
    ]
    outcomes = extract_from_notes(notes, get_order_fields(*CRITICAL_FIELDS)).select(
        "note_id", F.coalesce(*reasons, F.lit("accepted")).alias("outcome")
    )
    window = Window.partitionBy("outcome").orderBy(
        F.xxhash64(F.lit(seed), "note_id"), "note_id"
    )
    sampled = (
        outcomes.distinct()
        .withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= samples_per_outcome)
    )
    return (
        notes.join(F.broadcast(sampled), "note_id")
        .select("note_id", "outcome", "record")
        .distinct()
    )


def _read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(ORDER_NOTES.read(spark, data_dir))


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each field's extraction coverage, so that a change in wording is visible in the month it starts.

    Returns one row per `sent_month` and `field`, counting messages with no match and those whose match is not
    a valid date or number.
    """
    return monthly_coverage(_read_notes(spark, data_dir))


def ambiguous_field_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages where using a pattern's first match may have extracted the wrong value.

    Returns one row per message and `field` with conflicting matches: the match count and the first and last match.
    """
    return find_conflicting_matches(_read_notes(spark, data_dir))


def unmatched_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched phrases to show which pattern changes would recover the most orders.

    Returns one row per `field` and `wording` (the two words after the anchor phrase, with digits masked), with
    the message count and an example.
    """
    return count_unmatched_phrases(_read_notes(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of accepted and rejected messages for manual review of the extraction.

    Includes up to 50 messages per `outcome`, which is `accepted` or the first rejection reason.
    """
    return sample_by_outcome(_read_notes(spark, data_dir), seed=seed)
