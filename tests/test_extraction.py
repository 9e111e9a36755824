"""Tests for extracting fields from free-text order notes."""

from datetime import date

from orderlake.operators.cleaning import clean_orders
from orderlake.operators.extraction import (
    ORDER_FIELDS,
    WIDENED_FIELDS,
    Field,
    extract_from_notes,
    extract_fields_per_note,
)
from orderlake.sources.datasets import ORDER_NOTES
from tests.support import executed_plan, make_df, make_order_text, sample_dir


def read(spark, texts, fields=ORDER_FIELDS, then=lambda df: df):
    notes_df = make_df(spark, "note_id bigint, record string", enumerate(texts))
    return {
        row.note_id: row.asDict()
        for row in then(extract_fields_per_note(notes_df, fields)).collect()
    }


def assert_extracts(spark, cases, fields=ORDER_FIELDS):
    rows = read(spark, [make_order_text(**phrases) for phrases, _ in cases], fields)
    assert [
        {name: rows[index][name] for name in case[1]}
        for index, case in enumerate(cases)
    ] == [c[1] for c in cases]


def test_extracts_and_cleans_complete_record(spark):
    assert read(spark, [make_order_text().replace(" ", " \r\n\t")], then=clean_orders)[
        0
    ] == {
        "note_id": 0,
        "order_date": date(2024, 1, 5),
        "city": "New Aldwick",
        "country": "NORLAND",
        "vehicle_color": "Red",
        "vehicle_brand": "Vexa",
        "vehicle_model": "T3",
        "transport_mode": "Air Cargo",
        "shipment_date": date(2024, 1, 9),
        "delay_days": 3,
        "rating": 4,
        "max_rating": 5,
        "inventory_verified": True,
        "payment_confirmed": True,
        "delivery_duration_days": 4,
        "is_late_delivery": True,
    }


def test_standard_pattern_limitations(spark):
    cases = [
        (
            {"vehicle": "an orange Vexa T3"},
            {"vehicle_color": "", "vehicle_brand": "", "vehicle_model": ""},
        ),
        ({"vehicle": "a blue Orla CX-5"}, {"vehicle_model": "CX"}),
        ({"place": "São Vento, Norland"}, {"city": "", "country": ""}),
        (
            {"place": "Aldwick, Upper Province, Norland"},
            {"city": "Aldwick", "country": ""},
        ),
        ({"transport": "dispatch via Sea-Freight"}, {"transport_mode": ""}),
        (
            {"transport": "dispatch via rail on Monday"},
            {"transport_mode": "rail on Monday"},
        ),
        ({"delay": "1 day"}, {"delay_days": None}),
        ({"delay": "99999999999 days"}, {"delay_days": None}),
        (
            {"rating": "3 out of 9 checks and a rating of 4 out of 5"},
            {"rating": 4, "max_rating": 9},
        ),
        ({"ordered": "january 05, 2024"}, {"order_date": date(2024, 1, 5)}),
        ({"ordered": "Jan 5, 2024"}, {"order_date": None}),
        ({"ordered": "February 30, 2024"}, {"order_date": None}),
        ({"ordered": "May 1, 0000"}, {"order_date": None}),
        (
            {"checks": "Payment confirmation"},
            {"inventory_verified": False, "payment_confirmed": False},
        ),
    ]
    assert_extracts(spark, cases)


def test_widened_patterns_extract_values_standard_patterns_miss(spark):
    cases = [
        (
            {"vehicle": "a dark blue Škora CX-5"},
            {"vehicle_color": "dark blue", "vehicle_model": "CX-5"},
        ),
        (
            {"place": "São Vento, Upper Province, Norland"},
            {"city": "São Vento", "country": "Norland"},
        ),
        (
            {"transport": "transfer by roll-on ferry"},
            {"transport_mode": "roll-on ferry"},
        ),
        (
            {"delay": "1 day", "rating": "a rating of 3.5 out of 5"},
            {"delay_days": 1, "rating": 3.5},
        ),
    ]
    assert_extracts(spark, cases, WIDENED_FIELDS)


def test_extracts_custom_fields(spark):
    fields = [
        Field("due", r"due (\S+)", "date", date_formats=("yyyy-MM-dd", "dd.MM.yyyy")),
        Field("serial", r"no\. (\d+)", "bigint"),
    ]
    assert read(spark, ["no. 99999999999 due 31.12.2024", None], fields) == {
        0: {"note_id": 0, "due": date(2024, 12, 31), "serial": 99999999999},
        1: {"note_id": 1, "due": None, "serial": None},
    }


def test_rejects_only_orders_missing_required_fields(spark):
    invalid_texts = [
        make_order_text(ordered="?"),
        make_order_text(shipped="?"),
        make_order_text(place="St. Aldwick, Norland"),
        None,
    ]
    valid_text = make_order_text(
        vehicle="?", transport="?", delay="?", rating="?", shipped="January 1, 2024"
    )
    (valid_row,) = read(spark, [*invalid_texts, valid_text], then=clean_orders).values()
    expected = {
        "vehicle_brand": "",
        "is_late_delivery": None,
        "delivery_duration_days": -4,
    }
    assert {name: valid_row[name] for name in expected} == expected


def test_filter_on_extracted_field_does_not_reevaluate_regex(spark):
    orders_df = clean_orders(
        extract_from_notes(ORDER_NOTES.read(spark, sample_dir("sf0.001")))
    )
    filter_nodes = [
        line for line in executed_plan(orders_df).splitlines() if " Filter " in line
    ]
    assert filter_nodes
    assert not any("regexp" in line for line in filter_nodes)
