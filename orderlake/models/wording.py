"""Imputation of fields whose wording has changed, trained on the records that still match the regex.

The model is a decision list (Yarowsky, 1994): each word maps to its most frequent label, and a record
gets the label of its highest-confidence word. The model is a DataFrame with one row per word, so
neither the vocabulary nor the label set has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.columns import ensure_min_partitions, with_columns_once
from orderlake.operators.extraction import Field, get_order_fields, normalise_text
from orderlake.operators.joins import skew_safe_join
from orderlake.sources.datasets import ORDER_NOTES
from orderlake.sources.scratch import materialize

# Pseudo-count added to each word's total so that rare words do not get high confidence by chance.
_CONFIDENCE_SMOOTHING = 20


def learn_word_rules(training_df: DataFrame) -> DataFrame:
    """Return the most frequent `label` and its `reliability` for each `word`, given rows of `text` and `label`."""
    counts = (
        training_df.select("label", F.explode(_distinct_words("text")).alias("word"))
        .groupBy("word", "label")
        .count()
    )
    return counts.groupBy("word").agg(
        F.max(F.struct("count", "label"))["label"].alias("label"),
        (F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)).alias(
            "reliability"
        ),
    )


def apply_word_rules(notes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the `label` of the highest-confidence word in `text` per `note_id`; null only if there are no rules."""
    words = notes.select("note_id", F.explode(_distinct_words("text")).alias("word"))
    return (
        skew_safe_join(words, rules, ["word"], "left", ["note_id"])
        .groupBy("note_id")
        .agg(F.max(F.struct("reliability", "label"))["label"].alias("label"))
    )


def impute_field(notes: DataFrame, field: Field) -> DataFrame:
    """Predict the lowercase value of a text field for each non-blank note that its pattern does not match."""
    text_df = with_columns_once(
        notes.select("note_id", "record").distinct(), {"text": normalise_text("record")}
    )
    labelled_df = text_df.filter(F.trim("text") != "").withColumn(
        "label", F.lower(field.first_match(F.col("text")))
    )
    labelled_df = ensure_min_partitions(materialize(labelled_df.drop("record")))
    rules = materialize(learn_word_rules(labelled_df.filter(F.col("label") != "")))
    return apply_word_rules(labelled_df.filter(F.col("label") == ""), rules)


def _distinct_words(text_col: str) -> Column:
    """Tokenise text into distinct words, plus an empty token that provides the majority-label fallback."""
    return F.array_distinct(F.array_append(F.split(F.lower(text_col), r"\P{L}+"), ""))


def recover_transport_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the transport mode for notes that do not match its extraction pattern.

    Trains on the matching notes and returns one row per unmatched note, with its `predicted_mode`.
    """
    (transport_mode,) = get_order_fields("transport_mode")
    return impute_field(
        ORDER_NOTES.read(spark, data_dir), transport_mode
    ).withColumnRenamed("label", "predicted_mode")
