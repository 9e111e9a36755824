"""Usage analysis of the assistant's reply log. Statements are inspected as text and never executed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.assistant.replies import (
    ACCEPTED,
    ALLOWED_TABLE,
    accepted_replies,
    with_question_text,
    with_verdict,
)
from orderlake.functions.measures import percent
from orderlake.functions.text import ascii_lower
from orderlake.operators.columns import ensure_min_partitions, with_columns_once
from orderlake.sources.datasets import MODEL_REPLIES
from orderlake.sources.tables import EXPOSED_COLUMNS

# Word boundaries use \w lookarounds because in Java \w is ASCII-only and \b is not.
_STRING_LITERAL = r"'[^']*'"
_NUMBER_LITERAL = r"(?<!\w)[0-9]++(?!\w)"
_LITERAL_OR_COMMENT = rf"(?s){_STRING_LITERAL}|--[^\n]*|/\*.*?\*/"
_TABLE_NAME = r"(?i)(?<!\w)(?:from|join)\s+(\w++(?:\.\w++)++)"
_SECOND_STATEMENT = r";\s*[^\s;]"


def find_guard_bypasses(replies: DataFrame) -> DataFrame:
    """Return accepted replies that don't read the allowed table, read other tables or contain a second statement."""
    bypasses = with_audit_columns(accepted_replies(replies)).filter("bypasses_guard")
    return bypasses.select(
        "reply_id", "reads_clean_table", "other_tables", "second_statement"
    ).distinct()


def with_audit_columns(statements: DataFrame) -> DataFrame:
    """Add the tables each `statement` reads and a `bypasses_guard` flag, ignoring literals and comments."""
    tables = F.transform(
        F.regexp_extract_all("code", F.lit(_TABLE_NAME)), lambda name: F.lower(name)
    )
    audit_columns = {
        "reads_clean_table": F.array_contains("tables", ALLOWED_TABLE),
        "other_tables": F.array_join(
            F.sort_array(F.array_except("tables", F.array(F.lit(ALLOWED_TABLE)))), ","
        ),
        "second_statement": F.col("code").rlike(_SECOND_STATEMENT),
    }
    stripped = statements.withColumn(
        "code", F.regexp_replace("statement", _LITERAL_OR_COMMENT, " ")
    )
    bypasses_guard = (
        ~F.col("reads_clean_table")
        | (F.col("other_tables") != "")
        | F.col("second_statement")
    )
    return with_columns_once(
        stripped.withColumn("tables", tables), audit_columns
    ).withColumn("bypasses_guard", bypasses_guard)


def count_column_mentions(
    replies: DataFrame, columns: Sequence[str] = EXPOSED_COLUMNS
) -> DataFrame:
    """Return the count and percentage of accepted replies that mention each column as a whole word."""
    words = F.split(ascii_lower("statement"), r"\W+")
    mentioned_columns = F.array_intersect(F.lit(list(columns)), words)

    def build_usage_struct(name: str) -> Column:
        count = F.count_if(F.array_contains("mentioned", name))
        return F.struct(
            F.lit(name).alias("column_name"),
            count.alias("replies"),
            percent(count, F.count("*")).alias("share_pct"),
        )

    reply_mentions = (
        accepted_replies(replies)
        .select("reply_id", mentioned_columns.alias("mentioned"))
        .distinct()
    )
    return reply_mentions.agg(
        F.array(*map(build_usage_struct, columns)).alias("usage")
    ).select(F.inline("usage"))


def count_statement_templates(replies: DataFrame) -> DataFrame:
    """Count accepted replies per statement template, masking literals and normalizing case and whitespace."""
    statement_stats = (
        accepted_replies(replies)
        .select("reply_id", "asked_at", "statement")
        .distinct()
        .groupBy("statement")
        .agg(
            F.count("*").alias("replies"),
            F.min("asked_at").alias("first"),
            F.max("asked_at").alias("last"),
        )
    )
    template = F.regexp_replace(
        F.regexp_replace("statement", _STRING_LITERAL, "?"), _NUMBER_LITERAL, "?"
    )
    return (
        statement_stats.withColumn("shape", F.regexp_replace(template, r"\s+", " "))
        .groupBy(F.rtrim(ascii_lower("shape"), F.lit(" ;")).alias("shape"))
        .agg(
            F.sum("replies").alias("replies"),
            F.count("*").alias("statements"),
            F.min("first").alias("first_asked_at"),
            F.max("last").alias("last_asked_at"),
        )
    )


def count_statements(replies: DataFrame) -> DataFrame:
    """Count replies per `question_text` and `statement`. Rejected replies are counted under a null `statement`."""
    accepted_statement = F.when(F.col("verdict") == ACCEPTED, F.col("statement"))
    return (
        with_verdict(with_question_text(replies))
        .select("reply_id", "question_text", accepted_statement.alias("statement"))
        .distinct()
        .groupBy("question_text", "statement")
        .count()
    )


def get_most_frequent_statements(statement_counts: DataFrame) -> DataFrame:
    """Return each question's most frequent statement and asked/accepted counts, given `count_statements` output."""
    accepted_count = F.when(F.isnotnull("statement"), F.col("count")).otherwise(0)
    return statement_counts.groupBy("question_text").agg(
        F.sum("count").alias("asked"),
        F.sum(accepted_count).alias("accepted"),
        F.min(F.struct(-accepted_count, "statement"))["statement"].alias(
            "best_statement"
        ),
        F.max(accepted_count).alias("best_count"),
    )


def _read_reply_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(MODEL_REPLIES.read(spark, data_dir))


def allowlist_bypass_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged statements that bypassed the table allowlist.

    Returns one row per accepted reply that does not read the clean orders, reads `other_tables` or contains a
    second statement. Literals and comments are ignored.
    """
    return find_guard_bypasses(_read_reply_log(spark, data_dir))


def sql_column_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exposed columns the accepted statements use.

    Returns one row per exposed column, used or not, with the count and percentage of replies that mention it.
    """
    return count_column_mentions(_read_reply_log(spark, data_dir))


def statement_shape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accepted statements by template to identify candidates for gold tables.

    Returns one row per `shape` (a statement with literals masked and case and whitespace normalized), with its
    reply count, distinct statement count, and when it was first and last asked.
    """
    return count_statement_templates(_read_reply_log(spark, data_dir))


def question_sql_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently generated statement for each question.

    Returns one row per `question_text`, ignoring case and whitespace. Reusing its `best_statement` saves a
    model call.
    """
    return get_most_frequent_statements(
        count_statements(_read_reply_log(spark, data_dir))
    )
