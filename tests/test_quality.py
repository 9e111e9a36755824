"""Test audit guarantees that the reference SQL does not cover. All messages are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.errors import IntegrityError
from orderlake.quality.files import find_duplicate_files, diff_uploads
from orderlake.quality.notes import sample_by_outcome
from orderlake.quality.quarantine import (
    ACCEPTED_NOTES,
    validate_and_quarantine,
    recover_orders,
)
from orderlake.sources.datasets import FEED_FILES, FEED_LINES, ORDER_NOTES
from tests.support import (
    assert_same_rows,
    make_df,
    make_order_text,
    collect_sorted_rows,
    utc,
)
from tests.texts import line_rows, order_file

OUTCOMES = {
    "accepted": (range(1000), make_order_text().replace(" ", " \n")),
    "bad_order_date": (range(-3, 0), None),
    "bad_shipment_date": (range(1000, 1050), make_order_text(shipped="?", place="?")),
    "no_city": (range(2000, 2051), make_order_text(place="St. Aldwick, Norland")),
}


@pytest.fixture(scope="module")
def notes(spark):
    """Return notes for each outcome, with the first half of the accepted notes appearing ten times."""
    rows = [
        (note_id, None, record)
        for note_ids, record in OUTCOMES.values()
        for note_id in note_ids
    ]
    return make_df(spark, ORDER_NOTES, rows + rows[:500] * 9)


def test_sample_returns_up_to_fifty_distinct_notes_per_outcome(notes):
    sampled = collect_sorted_rows(sample_by_outcome(notes))
    assert Counter(outcome for _, outcome, _ in sampled) == {
        key: min(len(ids), 50) for key, (ids, _) in OUTCOMES.items()
    }
    assert len({note_id for note_id, _, _ in sampled}) == len(sampled)
    for note_id, outcome, record in sampled:
        note_ids, raw_record = OUTCOMES[outcome]
        assert note_id in note_ids
        assert record == raw_record


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(notes):
    sampled = collect_sorted_rows(sample_by_outcome(notes))
    assert (
        collect_sorted_rows(
            sample_by_outcome(
                notes.distinct().orderBy(F.desc("note_id")).repartition(3)
            )
        )
        == sampled
    )
    assert collect_sorted_rows(sample_by_outcome(notes, seed=1)) != sampled


def test_sample_is_approximately_uniform_across_id_ranges(notes):
    sampled = [
        row
        for seed in range(4)
        for row in collect_sorted_rows(sample_by_outcome(notes, 200, seed))
    ]
    bucket_counts = Counter(
        note_id // 250 for note_id, outcome, _ in sampled if outcome == "accepted"
    )
    assert [bucket_counts[bucket] for bucket in range(4)] == pytest.approx(
        [200] * 4, abs=40
    )


def test_notes_are_accepted_or_quarantined_and_fixable_rejects_are_recovered(
    spark, warehouse
):
    records = [
        make_order_text(),
        make_order_text(ordered="2024-01-05"),
        make_order_text(ordered="February 30, 2024"),
        None,
    ]
    rows = [(note_id, None, record) for note_id, record in enumerate(records)]
    rejects = validate_and_quarantine(warehouse, make_df(spark, ORDER_NOTES, rows * 2))
    assert_same_rows(rejects.select("note_id", "record"), list(enumerate(records))[1:])

    ((accepted_id, *fields),) = collect_sorted_rows(warehouse.read(ACCEPTED_NOTES))
    assert accepted_id == 0
    assert_same_rows(
        recover_orders(rejects).select(ACCEPTED_NOTES.columns), [(1, *fields)]
    )


def test_quarantine_raises_on_conflicting_records_for_same_note_id(spark, warehouse):
    with pytest.raises(IntegrityError, match="1 notes were received but 2"):
        validate_and_quarantine(
            warehouse,
            make_df(spark, ORDER_NOTES, [(1, None, make_order_text()), (1, None, "?")]),
        )


def test_duplicate_file_detection_is_order_sensitive_at_every_digest_level(spark):
    values = list("abcdefghijklmnopqrst")
    files = {
        1: values,
        2: ["", *values[:7], None, *values[7:]],
        3: [*values[:-2], "t", "s"],
        4: values[::-1],
    }
    assert_same_rows(
        find_duplicate_files(make_df(spark, FEED_LINES, line_rows(files)), fan_in=2),
        [(2, 1, 20)],
    )


def test_reuploaded_file_is_diffed_at_record_level(spark):
    uploads = [
        (1, "a", utc(2024, 1, 1)),
        (3, "a", utc(2024, 1, 2)),
        (2, "a", utc(2024, 1, 3)),
    ]
    files = {
        1: order_file("Vexa", "Vexa", "Orla"),
        2: order_file("Orla", "Vexa", "New", "New"),
        3: ["passed over"],
    }
    changes = diff_uploads(
        make_df(spark, FEED_FILES, uploads),
        make_df(spark, FEED_LINES, line_rows(files)),
    )
    assert_same_rows(changes, [("a", 3, 1, 2, 2, 2, 1)])
