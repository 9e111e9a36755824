"""Tests for the assistant's SQL generation and execution. All questions, replies and API keys are fake."""

import io
import json
import urllib.error
import urllib.request

import pytest
from orderlake.assistant.client import KEY_VARIABLE, ChatClient
from orderlake.assistant.drafting import generate_statements, generate_sql_for_questions
from orderlake.assistant.stand_ins import stand_in
from orderlake.sources.datasets import CAR_ORDERS, MODEL_REPLIES
from orderlake.sources.tables import PUBLISHED_ORDERS, Table
from tests.support import make_df, order, collect_sorted_rows, run_sql

ORDERS = "silver.car_orders_clean"
SECRETS = Table("gold.secrets", "id bigint")


@pytest.fixture
def published(spark, warehouse):
    warehouse.overwrite(
        PUBLISHED_ORDERS,
        make_df(spark, CAR_ORDERS, [order(1), order(2, rating=None, city="Brume")]),
    )
    warehouse.overwrite(SECRETS, spark.range(3))
    spark.range(3).createOrReplaceTempView("secret_view")
    return warehouse


def test_calls_model_once_per_question_without_usable_logged_reply(spark):
    call_count = spark.sparkContext.accumulator(0)

    def fake_model(prompt):
        call_count.add(1)
        if not prompt.endswith("How many?") or "delay_days int" not in prompt:
            return None
        reply = "```sql\nSELECT count(*) FROM silver.car_orders_clean\n```"
        return json.dumps({"choices": [{"message": {"content": reply}}]})

    log_rows = [
        (1, None, "Cities?", f"SELECT city FROM {ORDERS}"),
        (2, None, "How many?", "No."),
    ]
    log_df = make_df(spark, MODEL_REPLIES, log_rows)
    questions_df = make_df(
        spark,
        "question string",
        zip([" cities? ", "How many?", "how  many?", "Weather?", "", None]),
    )
    statements_df = generate_statements(questions_df, log_df, fake_model).drop(
        "question"
    )
    expected = [
        ("cities?", 1, "log", f"SELECT city FROM {ORDERS}", "accepted"),
        ("how many?", 2, "model", f"SELECT count(*) FROM {ORDERS}", "accepted"),
        ("weather?", 1, "model", "", "no_sql"),
    ]
    assert (
        collect_sorted_rows(statements_df)
        == collect_sorted_rows(statements_df)
        == expected
    )
    assert call_count.value == 2


def test_truncated_response_is_retried_without_max_tokens(monkeypatch):
    def fake_urlopen(request, timeout):
        return io.BytesIO(
            b'{"finish_reason": "length"}'
            if "max_tokens" in json.loads(request.data)
            else b"whole"
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert ChatClient("https://model.invalid", "any-model")("Hello?") == "whole"


def make_http_error(status_code):
    return urllib.error.HTTPError(
        "https://model.invalid", status_code, "refused", {}, io.BytesIO(b"refused")
    )


@pytest.mark.parametrize(
    ("outcomes", "body"),
    [
        ([make_http_error(429), TimeoutError(), b"answer"], "answer"),
        ([make_http_error(401)], "refused"),
        ([TimeoutError()] * 4, None),
    ],
)
def test_client_retries_only_transient_errors_up_to_limit(monkeypatch, outcomes, body):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        outcome = outcomes[len(requests) - 1]
        if isinstance(outcome, Exception):
            raise outcome
        return io.BytesIO(outcome)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv(KEY_VARIABLE, "made-up-key")
    assert (
        ChatClient("https://model.invalid", "any-model", first_pause_seconds=0)(
            "Hello?"
        )
        == body
    )
    assert len(requests) == len(outcomes)
    assert requests[0].get_header("Authorization") == "Bearer made-up-key"
    assert json.loads(requests[0].data)["messages"] == [
        {"role": "user", "content": "Hello?"}
    ]
