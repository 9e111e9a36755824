"""Regex-based extraction of typed fields from free text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import null_to_empty, collapse_whitespace
from orderlake.operators.columns import with_columns_once


@dataclass(frozen=True)
class Field:
    """A column extracted from a capture group in the first match of a Java regular expression.

    `data_type` is a Spark SQL type. Strings are empty when unmatched, booleans indicate whether the pattern
    matched, and other types are null when missing or unparseable. Malformed values never raise an error.
    Dates are parsed with the first matching format in `date_formats`.
    """

    name: str
    pattern: str
    data_type: str = "string"
    group: int = 1
    date_formats: tuple[str, ...] = ("MMMM d, yyyy",)

    def matches(self, text: Column) -> Column:
        """Return whether the pattern occurs in the text."""
        return text.rlike(self.pattern)

    def first_match(self, text: Column) -> Column:
        """Return the raw text of the first match, or an empty string if there is none."""
        return F.regexp_extract(text, self.pattern, self.group)

    def all_matches(self, text: Column) -> Column:
        """Return the raw text of every match, from left to right."""
        return F.regexp_extract_all(text, F.lit(self.pattern), self.group)

    def parse(self, match: Column) -> Column:
        """Convert matched text to the field's data type."""
        if self.data_type == "string":
            return match
        # A failed cast throws and catches an exception internally; null input avoids that cost.
        raw_value = F.nullif(match, F.lit(""))
        if self.data_type == "date":
            # An explicit era rejects the invalid year 0000, which Spark would otherwise accept.
            with_era = F.concat(raw_value, F.lit(" AD"))
            return F.coalesce(
                *[
                    F.try_to_date(with_era, f"{date_format} G")
                    for date_format in self.date_formats
                ]
            )
        return raw_value.try_cast(self.data_type)

    def read(self, text: Column) -> Column:
        """Extract the field's typed value from the text."""
        return (
            self.matches(text)
            if self.data_type == "boolean"
            else self.parse(self.first_match(text))
        )


# Extraction patterns for the standard order text format.
ORDER_FIELDS = (
    Field("order_date", r"On ([A-Za-z]+ \d{1,2}, \d{4})", "date"),
    Field("city", r"customer from ([A-Za-z\s]+),"),
    Field("country", r"customer from [A-Za-z\s]+, ([A-Za-z\s]+) placed"),
    Field("vehicle_color", r"order for a ([A-Za-z]+)"),
    Field("vehicle_brand", r"order for a [A-Za-z]+ ([A-Za-z]+)"),
    Field("vehicle_model", r"order for a [A-Za-z]+ [A-Za-z]+ ([A-Za-z0-9]+)"),
    Field("transport_mode", r"dispatch via ([A-Za-z\s]+)\."),
    Field("shipment_date", r"departed on ([A-Za-z]+ \d{1,2}, \d{4})", "date"),
    Field("delay_days", r"delay of (\d+) days", "int"),
    Field("rating", r"rating of (\d+) out of", "int"),
    Field("max_rating", r"out of (\d+)", "int"),
    Field("inventory_verified", "inventory verification", "boolean"),
    Field("payment_confirmed", "payment confirmation", "boolean"),
)

_WIDENED_VEHICLE_PATTERN = (
    r"order for an? ((?:dark |DARK )?[\p{L}-]+) ([\p{L}-]+) ([\p{L}0-9-]+)"
)
_WIDENED_RATING_PATTERN = r"rating of ([0-9]+(?:\.[0-9]+)?) out of ([0-9]+)"

# Broader patterns that also accept accents, hyphens, provinces, decimal ratings, `1 day` and `transfer by`.
WIDENED_FIELDS = (
    Field("city", r"customer from ([^,]+?)(?:,| placed)"),
    Field("country", r"customer from (?:[^,]+, ){1,2}?([^,.]+?) placed"),
    Field("vehicle_color", _WIDENED_VEHICLE_PATTERN, group=1),
    Field("vehicle_brand", _WIDENED_VEHICLE_PATTERN, group=2),
    Field("vehicle_model", _WIDENED_VEHICLE_PATTERN, group=3),
    Field("transport_mode", r"(?:dispatch via|transfer by) ([A-Za-z -]+)[.,]"),
    Field("delay_days", r"delay of ([0-9]+) day", "int"),
    Field("rating", _WIDENED_RATING_PATTERN, "double", group=1),
    Field("max_rating", _WIDENED_RATING_PATTERN, "int", group=2),
)

_LENIENT_DATE_PATTERN = (
    r"([A-Za-z]+ \d{1,2}, \d{4}|\d{1,2} [A-Za-z]+ \d{4}|\d{4}-\d\d-\d\d)"
)
_LENIENT_DATE_FORMATS = ("MMMM d, yyyy", "MMM d, yyyy", "d MMMM yyyy", "yyyy-MM-dd")

# The standard fields, extended to accept other unambiguous date and location formats.
LENIENT_FIELDS = (
    Field(
        "order_date",
        f"(?:On|Dated) {_LENIENT_DATE_PATTERN}",
        "date",
        date_formats=_LENIENT_DATE_FORMATS,
    ),
    Field(
        "shipment_date",
        f"departed on {_LENIENT_DATE_PATTERN}",
        "date",
        date_formats=_LENIENT_DATE_FORMATS,
    ),
    *[field for field in WIDENED_FIELDS if field.name in ("city", "country")],
    *[
        field
        for field in ORDER_FIELDS
        if field.name not in ("order_date", "shipment_date", "city", "country")
    ],
)


def override_patterns(patterns: Mapping[str, str]) -> tuple[Field, ...]:
    """Return the standard fields with their patterns overridden by field name."""
    if unknown_fields := patterns.keys() - {field.name for field in ORDER_FIELDS}:
        raise ValueError(f"There is no field {min(unknown_fields)}.")
    return tuple(
        replace(field, pattern=patterns.get(field.name, field.pattern))
        for field in ORDER_FIELDS
    )


# The standard fields, extended to match the newer wording used by senders.
REWORDED_FIELDS = override_patterns(
    {
        "order_date": r"(?:On|Dated) ([A-Za-z]+ \d{1,2}, \d{4})",
        "transport_mode": r"(?:dispatch via|transfer by) ([A-Za-z\s]+)\.",
        "delay_days": r"delay of (\d+) day",
    }
)


def get_order_fields(*names: str) -> list[Field]:
    """Return the named standard fields in the requested order."""
    fields_by_name = {field.name: field for field in ORDER_FIELDS}
    return [fields_by_name[name] for name in names]


def normalise_text(text: Column | str) -> Column:
    """Prepare text for matching by replacing null with an empty string and collapsing whitespace."""
    return collapse_whitespace(null_to_empty(text))


def extract_fields(
    df: DataFrame, fields: Sequence[Field] = ORDER_FIELDS, text_col: str = "record"
) -> DataFrame:
    """Add one typed column per field, extracted from the whitespace-normalised `text_col`."""
    return with_columns_once(
        df, {field.name: field.read(F.col(text_col)) for field in fields}
    )


def extract_from_notes(
    notes: DataFrame, fields: Sequence[Field] = ORDER_FIELDS
) -> DataFrame:
    """Add one typed column per field to the notes, leaving the raw `record` column unchanged."""
    return extract_fields(
        notes.withColumn("_prose", normalise_text("record")), fields, "_prose"
    ).drop("_prose")


def extract_fields_per_note(
    notes: DataFrame, fields: Sequence[Field] = ORDER_FIELDS
) -> DataFrame:
    """Return one row of fields per `note_id`. Deduplicates after extraction to avoid shuffling raw text."""
    return (
        extract_from_notes(notes, fields)
        .select("note_id", *[field.name for field in fields])
        .distinct()
    )
