"""Test corpus queries against reference SQL and on empty tables, and the pipeline on synthetic data."""

import random
import re

import pytest

import corpus_pipeline
from orderlake.definitions import read_sql_definition
from orderlake.llm import queries
from orderlake.llm.cli import QUERIES, main
from orderlake.llm.datasets import DOCUMENTS
from orderlake.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    has_clashing_columns,
    run_sql,
    with_clashing_columns,
    words,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    executed_plan,
    collect_sorted_rows,
    sample_dir,
)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, "benchmark_overlap"),
        (queries.near_duplicate_components, "near_duplicate_components"),
        (queries.katz_scores, "unigram_scores"),
    ],
)
def test_query_matches_reference_sql(spark, query, statement):
    expected = run_sql(read_sql_definition(statement), sample_dir("sf0.01"))
    actual = query(spark, sample_dir("sf0.01")).select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query", [queries.chat_examples, queries.mixture_rates, queries.shard_manifest]
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, query):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        executed_plan(query(spark, sample_dir("sf0.001"))),
    )


def test_cli_writes_query_result(spark, tmp_path):
    main(["chat_examples", sample_dir("sf0.001"), f"{tmp_path}/examples"], spark)
    assert spark.read.parquet(f"{tmp_path}/examples").count() > 0


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    question = " ".join(words(rng, 14))
    texts = {n: " ".join(words(rng, 80, 300)) for n in range(400)}
    toxic_ids = set(range(0, 400, 10))
    duplicate_ids = {501, 502}
    contaminated_ids = {601}
    # The toxic examples are synthetic test data.
    texts |= {n: f"{texts[n]} you nitwit" for n in toxic_ids} | dict(
        enumerate([*EDGE_CASE_TEXTS, "long " * 100_000], 700)
    )
    texts |= {
        501: texts[1],
        502: texts[2] + " and more",
        601: f"{' '.join(words(rng, 80, 300))} {question}",
    }
    rows = [
        (n, text, ("en", "de", None)[n % 3], ("a", "a", "b", None)[n % 4], None)
        for n, text in texts.items()
    ]
    labels = [(n, 1, int(n in toxic_ids)) for n in range(300)]
    corpus_dir = write_corpus(
        tmp_path, documents=[*rows, rows[5]], labels=labels, benchmark=[(1, question)]
    )

    docs_df, ids_by_stage = with_clashing_columns(DOCUMENTS.read(spark, corpus_dir)), [
        set(texts)
    ]
    for _, stage in corpus_pipeline.STAGES:
        input_columns, docs_df = docs_df.columns, materialize(
            stage(spark, docs_df, corpus_dir)
        )
        assert docs_df.columns[
            : len(input_columns)
        ] == input_columns and has_clashing_columns(docs_df.collect())
        ids_by_stage.append({row.doc_id for row in docs_df.collect()})
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:4])
    ] == [toxic_ids, duplicate_ids, contaminated_ids]
    assert set() < ids_by_stage[5] == ids_by_stage[4] < ids_by_stage[3]
    assert sorted(row[:5] for row in docs_df.collect()) == sorted(
        row for row in rows if row[0] in ids_by_stage[5]
    )
