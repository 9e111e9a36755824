"""Tests that sketches stay within their error bounds and backfitting matches a pandas reference implementation."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlake.operators.backfitting import backfit
from orderlake.plans.dimensions import DIMENSIONS
from orderlake.reports import estimates
from orderlake.reports.delays import DELAY_FACTORS, delay_attribution
from orderlake.sources.datasets import CAR_ORDERS
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def orders(data_dir):
    return pd.read_parquet(f"{data_dir}/car_orders.parquet")


def test_dimension_sizes(spark, data_dir, orders):
    orders_by_year = {
        str(year): group
        for year, group in orders.groupby(orders.order_date.map(lambda day: day.year))
    }
    expected = {}
    for period, group in {
        **orders_by_year,
        **({"all": orders} if orders_by_year else {}),
    }.items():
        expected["date", period] = len({*group.order_date, *group.shipment_date}), len(
            group
        )
        for dimension in DIMENSIONS:
            expected[dimension.name, period] = len(
                group.drop_duplicates(list(dimension.natural_key))
            ), len(group)
    assert collect_sorted_rows(estimates.approx_dimension_sizes(spark, data_dir)) == [
        (*key, pytest.approx(cardinality, rel=0.05, abs=2), total)
        for key, (cardinality, total) in sorted(expected.items())
    ]


def test_duration_quantiles(spark, data_dir, orders):
    lane_durations = (
        orders[orders.delivery_duration_days >= 0]
        .groupby(["country", "transport_mode"])
        .delivery_duration_days
    )
    result = collect_sorted_rows(estimates.approx_duration_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*lane, len(durations)) for lane, durations in lane_durations
    ]
    for country, mode, total, *quantiles in result:
        durations = lane_durations.get_group((country, mode))
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (durations == value).any()
            assert (durations < value).sum() <= (probability + 0.005) * total + 1
            assert (durations <= value).sum() >= (probability - 0.005) * total - 1


def assert_frequent_locations(result_df, exact_counts):
    approx_counts = {
        (city, country): count
        for city, country, count in collect_sorted_rows(result_df)
    }
    total = sum(exact_counts.values())
    assert {
        location for location, count in exact_counts.items() if count >= 0.005 * total
    } <= set(approx_counts)
    for location, estimate in approx_counts.items():
        assert exact_counts[location] >= 0.004 * total
        assert abs(estimate - exact_counts[location]) <= 0.001 * total


def test_frequent_locations(spark, data_dir, orders):
    exact_counts = orders.groupby(["city", "country"]).size().to_dict()
    assert_frequent_locations(
        estimates.approx_frequent_locations(spark, data_dir), exact_counts
    )


def test_frequent_locations_when_long_tail_exceeds_sketch_capacity(spark):
    city = F.expr("if(id % 2 = 0, id + 1000, floor(sqrt(pmod(hash(id), 14400))))").cast(
        "string"
    )
    orders_df = spark.range(0, 300_000, 1, 3).select(
        city.alias("city"), F.lit("").alias("country")
    )
    exact_counts = {
        (city, ""): count
        for city, count in collect_sorted_rows(orders_df.groupBy("city").count())
    }
    assert_frequent_locations(
        estimates.estimate_frequent_locations(orders_df), exact_counts
    )


def expected_adjusted_delays(orders, sweeps):
    observed = orders.dropna(subset="delay_days")
    global_mean = observed.delay_days.mean()
    effects = pd.DataFrame(0.0, observed.index, DELAY_FACTORS)
    for factor in DELAY_FACTORS * sweeps:
        partial_residuals = (
            observed.delay_days - global_mean - effects.drop(columns=factor).sum(axis=1)
        )
        effects[factor] = partial_residuals.groupby(observed[factor]).transform("mean")
    return [
        (
            factor,
            level,
            len(group),
            group.delay_days.mean(),
            global_mean + effects[factor][group.index[0]],
        )
        for factor in DELAY_FACTORS
        for level, group in observed.groupby(factor)
    ]


def test_delay_attribution(spark, data_dir, orders):
    assert_same_rows(
        delay_attribution(spark, data_dir), expected_adjusted_delays(orders, sweeps=10)
    )


def test_backfitting_with_broadcast_disabled(spark, awkward_dir, no_broadcast):
    fitted_df = backfit(
        CAR_ORDERS.read(spark, awkward_dir), DELAY_FACTORS, "delay_days", sweeps=2
    )
    assert_same_rows(
        fitted_df,
        expected_adjusted_delays(
            pd.read_parquet(CAR_ORDERS.path(awkward_dir)), sweeps=2
        ),
    )
