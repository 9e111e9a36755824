"""Generate SQL for a batch of natural-language questions with as few model calls as possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.assistant.answers import QUESTION_OUTCOMES, is_valid_query, run_statement
from orderlake.assistant.client import (
    TRUNCATED_RESPONSE_PATTERN,
    ChatClient,
    Model,
    call_model,
)
from orderlake.assistant.replies import (
    ACCEPTED,
    ALLOWED_TABLE,
    with_question_text,
    with_reply,
    with_verdict,
)
from orderlake.assistant.stand_ins import stand_in
from orderlake.assistant.submitting import submit_each
from orderlake.assistant.usage import (
    count_statements,
    get_most_frequent_statements,
    with_audit_columns,
)
from orderlake.errors import ForbiddenStatement
from orderlake.operators.joins import skew_safe_join
from orderlake.sources.datasets import MODEL_REPLIES
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import EXPOSED_COLUMNS, PUBLISHED_ORDERS
from orderlake.sources.warehouse import Warehouse

_TYPED_COLUMNS = [
    column
    for column in PUBLISHED_ORDERS.schema.split(", ")
    if column.split()[0] in EXPOSED_COLUMNS
]

INSTRUCTIONS = (
    f"Translate the question below into one Spark SQL query over {ALLOWED_TABLE}, which holds one row "
    f"per car order. Its columns are: {', '.join(_TYPED_COLUMNS)}. Countries are in capitals; cities, "
    "brands and transport modes are capitalised; unknown text is empty and unknown numbers are null. "
    "Read no other table. Begin with SELECT and reply with nothing but the query.\n\n"
)


def build_prompt(question: Column | str) -> Column:
    """Build the full prompt for a question."""
    return F.concat(F.lit(INSTRUCTIONS), question)


def ask_model(questions: DataFrame, model: Model, calls_at_once: int = 8) -> DataFrame:
    """Add the model's `reply` to each `question`, or null if the reply is missing or truncated.

    Model calls cost money and are nondeterministic, so responses are materialized before use.
    """
    responses = questions.repartition(calls_at_once).withColumn(
        "body", call_model(build_prompt("question"), model)
    )
    return with_reply(
        materialize(responses).withColumn(
            "body",
            F.when(~F.col("body").rlike(TRUNCATED_RESPONSE_PATTERN), F.col("body")),
        )
    )


def get_reusable_statements(
    reply_log: DataFrame, failed_statements: DataFrame | None = None
) -> DataFrame:
    """Return the most frequent valid `statement` logged for each `question_text`.

    A valid statement reads only the clean orders, passes Spark's analyzer and is not in `failed_statements`. Only
    the top candidate for each question is analysed, falling back to the next if it is invalid. Analysis can only run
    on the driver, so candidates that differ only in filter literals are analysed once, via their shared `stand_in`.
    """
    candidates = (
        with_audit_columns(count_statements(reply_log))
        .filter("NOT bypasses_guard")
        .select("question_text", "statement", "count")
    )
    candidates = materialize(
        candidates
        if failed_statements is None
        else candidates.join(failed_statements, "statement", "left_anti")
    )
    reusable = candidates.drop("count").limit(0)
    while not candidates.isEmpty():
        top_candidates = get_most_frequent_statements(candidates).select(
            "question_text", F.col("best_statement").alias("statement")
        )
        top_candidates = materialize(
            top_candidates.withColumn("stand_in", stand_in(F.col("statement")))
        )
        validation_results = submit_each(
            top_candidates.select("stand_in").distinct(),
            lambda row: {
                "is_valid": is_valid_query(reply_log.sparkSession, row.stand_in)
            },
            "is_valid boolean",
        )
        checked_candidates = skew_safe_join(
            top_candidates, validation_results, ["stand_in"], "inner", ["question_text"]
        )
        valid_candidates = checked_candidates.filter("is_valid").select(
            reusable.columns
        )
        reusable = reusable.union(valid_candidates)
        candidates = candidates.join(valid_candidates, "question_text", "left_anti")
        candidates = materialize(
            candidates.join(
                checked_candidates.filter("NOT is_valid"), "statement", "left_anti"
            )
        )
    return reusable


def generate_statements(
    questions: DataFrame,
    reply_log: DataFrame,
    model: Model | None,
    failed_statements: DataFrame | None = None,
    calls_at_once: int = 8,
) -> DataFrame:
    """Return one statement and its guard verdict per distinct question, ignoring case and whitespace.

    `source` is `log` if the statement comes from `get_reusable_statements`, `model` if the model was called, and
    `unanswered` if a call was needed but no model was given. `asked` counts the matching rows in `questions`.
    """
    distinct_questions = (
        with_question_text(questions)
        .groupBy("question_text")
        .agg(F.min(F.trim("question")).alias("question"), F.count("*").alias("asked"))
    )
    cached_replies = get_reusable_statements(
        reply_log, failed_statements
    ).withColumnRenamed("statement", "reply")
    drafts = distinct_questions.join(
        cached_replies, "question_text", "left"
    ).withColumn("source", F.when(F.isnull("reply"), "unanswered").otherwise("log"))
    if model:
        drafts = materialize(drafts)
        new_replies = ask_model(
            drafts.filter(F.isnull("reply")), model, calls_at_once
        ).withColumn("source", F.lit("model"))
        drafts = drafts.filter(F.isnotnull("reply")).unionByName(new_replies)
    return with_verdict(drafts).select(
        "question_text", "question", "asked", "source", "statement", "verdict"
    )


def ask(spark: SparkSession, question: str, model: Model) -> tuple[str, DataFrame]:
    """Answer one question from the published clean orders, returning the generated statement and its result."""
    question_df = spark.createDataFrame([(question,)], "question string")
    draft = with_verdict(ask_model(question_df, model, calls_at_once=1)).first()
    if draft.verdict != ACCEPTED:
        raise ForbiddenStatement(
            f"The model's reply was refused as {draft.verdict}: {draft.reply!r}"
        )
    return draft.statement, run_statement(spark, draft.statement)


def generate_sql_for_questions(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Generate SQL for every logged question, calling a model for those with no reusable statement.

    Returns one row per distinct question with its `statement`, `verdict` and `source`.
    `model` defaults to the one configured in the session.
    """
    reply_log = MODEL_REPLIES.read(spark, data_dir)
    failed_statements = (
        Warehouse.of_session(spark)
        .read(QUESTION_OUTCOMES)
        .filter("status = 'error'")
        .select("statement")
    )
    questions = reply_log.select("reply_id", "question").distinct()
    return generate_statements(
        questions, reply_log, model or ChatClient.of_session(spark), failed_statements
    )
