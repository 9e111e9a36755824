"""Test that models beat simple baselines on held-out data and handle insufficient training data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlake.models import forecast, locations, predictors, wording
from orderlake.models.predictors import (
    DEFAULT_CUTOFF,
    DURATION,
    LATENESS,
    predict_later_orders,
)
from orderlake.models.store import load_model
from orderlake.sources.datasets import CAR_ORDERS
from tests.support import (
    assert_same_rows,
    make_df,
    order,
    make_order_text,
    collect_sorted_rows,
    sample_dir,
    write_data,
)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def sample(request):
    return sample_dir(request.param)


@pytest.fixture(scope="module")
def orders(sample):
    return pd.read_parquet(f"{sample}/car_orders.parquet").set_index("order_key")


def model_and_baseline_errors(result, orders, labels):
    """Return holdout errors for the model and a baseline that predicts the training mean per transport mode."""
    predicted = result.toPandas().set_index("order_key").iloc[:, 0]
    is_train = orders.order_date < DEFAULT_CUTOFF
    assert sorted(predicted.index) == sorted(orders.index[~is_train])
    assert predicted.notna().all()
    mean_by_mode = labels[is_train].groupby(orders.transport_mode).mean()
    baseline = (
        orders.transport_mode[~is_train]
        .map(mean_by_mode)
        .fillna(labels[is_train].mean())
    )
    return (predicted - labels).dropna(), (baseline - labels).dropna()


def test_late_risk_beats_per_mode_late_rate_baseline(spark, sample, orders):
    was_late = orders.is_late_delivery.astype(float)
    model_errors, baseline_errors = model_and_baseline_errors(
        predictors.late_delivery_risk(spark, sample), orders, was_late
    )
    assert (model_errors**2).mean() <= 0.95 * (baseline_errors**2).mean()


def test_duration_estimate_beats_per_mode_mean_baseline(spark, sample, orders):
    days = orders.delivery_duration_days.where(orders.delivery_duration_days >= 0)
    model_errors, baseline_errors = model_and_baseline_errors(
        predictors.delivery_duration_estimate(spark, sample), orders, days
    )
    assert model_errors.abs().mean() <= 0.95 * baseline_errors.abs().mean()


def test_rating_estimate_beats_mean_baseline(spark, sample, orders):
    result = (
        predictors.missing_rating_estimate(spark, sample)
        .toPandas()
        .set_index("order_key")
        .sort_index()
    )
    is_rated = (orders.max_rating == 5) & orders.rating.between(1, 5)
    is_train = is_rated & (orders.order_date < DEFAULT_CUTOFF)
    assert result.rated.equals(is_rated[~is_train].sort_index())
    assert result.estimated_rating.between(1, 5).all()
    actual = orders.rating[is_rated & ~is_train]
    baseline = orders.rating[is_train].mean()
    assert ((result.estimated_rating - actual) ** 2).mean() ** 0.5 <= 0.8 * (
        (baseline - actual) ** 2
    ).mean() ** 0.5


@pytest.mark.parametrize(
    "predictor", [LATENESS, DURATION], ids=lambda predictor: predictor.name
)
def test_saved_model_scores_unlabeled_orders(spark, warehouse, awkward_dir, predictor):
    orders = CAR_ORDERS.read(spark, awkward_dir)
    assert load_model(warehouse, predictor.name) is None
    scored = predict_later_orders(warehouse, predictor, orders, DEFAULT_CUTOFF)
    outcome_columns = (
        "shipment_date",
        "delay_days",
        "rating",
        "max_rating",
        "delivery_duration_days",
        "is_late_delivery",
    )
    unlabeled = orders.where(F.col("order_date") >= DEFAULT_CUTOFF).drop(
        *outcome_columns
    )
    assert_same_rows(
        predictor.score(load_model(warehouse, predictor.name), unlabeled).select(
            scored.columns
        ),
        scored,
    )


@pytest.mark.parametrize(
    ("past", "expected"),
    [
        ([], [None, None, None]),
        ([order(1)], [0.0, 10.0, 4.0]),
        ([order(1, delay_days=2, rating=1)], [1.0, 10.0, 1.0]),
    ],
)
def test_holdout_labels_do_not_leak_with_insufficient_training_data(
    spark, tmp_path, past, expected
):
    holdout_order = order(
        2,
        order_date=DEFAULT_CUTOFF,
        country="",
        transport_mode="Barge",
        delay_days=50,
        rating=2,
    )
    data_dir = write_data(tmp_path, car_orders=[*past, holdout_order])
    jobs = (
        predictors.late_delivery_risk,
        predictors.delivery_duration_estimate,
        predictors.missing_rating_estimate,
    )
    assert [
        row[-1] for job in jobs for row in job(spark, data_dir).collect()
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    "predictor", [LATENESS, DURATION], ids=lambda predictor: predictor.name
)
def test_learns_per_category_effects_for_high_cardinality_feature(spark, predictor):
    def make_country_order(index):
        return order(
            index,
            country=f"LAND {index}",
            delay_days=index % 2,
            delivery_duration_days=index % 2,
        )

    orders = make_df(
        spark, CAR_ORDERS, map(make_country_order, [*range(6000)] * 5 + [1] * 5000)
    )
    scores = (
        predictor.score(predictor.train(orders), orders)
        .toPandas()
        .groupby("order_key")[predictor.name]
        .first()
    )
    assert ((scores > 0.5) == (scores.index % 2 == 1)).mean() > 0.99
    assert scores[1] > 0.95


def test_forecast_uses_all_years_with_recency_weighting(spark):
    def forecast_july_and_august(peak_year):
        months = [
            date(year, month, 1) for year in range(2019, 2025) for month in range(1, 13)
        ]
        orders = [
            order(0, order_date=month)
            for month in months * 50 + [date(peak_year, 7, 1)] * 50
        ]
        return collect_sorted_rows(
            forecast.forecast_brands(make_df(spark, CAR_ORDERS, orders), DEFAULT_CUTOFF)
        )[:2]

    recent_lift, old_lift = (
        july[2] / august[2]
        for july, august in map(forecast_july_and_august, (2023, 2019))
    )
    assert recent_lift > old_lift > 1.01


def test_forecast_beats_trailing_six_month_mean_baseline(spark, sample, orders):
    counts = pd.crosstab(
        orders.vehicle_brand, orders.order_date.map(lambda day: day.replace(day=1))
    )
    history = counts.loc[:, counts.columns < DEFAULT_CUTOFF]
    actual = counts.loc[:, counts.columns >= DEFAULT_CUTOFF]
    actual = actual[history.any(axis=1)]
    result = forecast.brand_demand_forecast(spark, sample).toPandas()
    predicted = result.pivot(
        index="vehicle_brand", columns="order_month", values="forecast_orders"
    )
    assert (list(predicted.index), list(predicted.columns)) == (
        list(actual.index),
        list(actual.columns),
    )
    baseline_errors = actual.sub(history.iloc[:, -6:].mean(axis=1), axis=0)
    assert (
        predicted - actual
    ).abs().sum().sum() <= 0.7 * baseline_errors.abs().sum().sum()


@pytest.mark.parametrize(
    ("placed", "expected"),
    [
        ([], []),
        ([date(2024, 7, 1)], []),
        ([date(2024, 5, 31)] * 4, [2.0] * 6),
        ([date(1, 1, 1)], [0.0] * 6),
        (
            [date(2023, 6, 1), date(2023, 8, 1), date(2024, 6, 1), date(2024, 6, 30)],
            [0.0, 2.0, 0.0, 0.0, 0.0, 0.0],
        ),
    ],
)
def test_forecast_handles_sparse_history(spark, placed, expected):
    orders = make_df(
        spark,
        CAR_ORDERS,
        [order(key, order_date=day) for key, day in enumerate(placed)],
    )
    assert [
        row[2]
        for row in collect_sorted_rows(forecast.forecast_brands(orders, DEFAULT_CUTOFF))
    ] == pytest.approx(expected)


def test_service_segments_have_low_within_cluster_variance(spark, sample, orders):
    valid_orders = orders.dropna(subset=["delay_days", "rating"]).query(
        "delivery_duration_days >= 0"
    )
    by_location = valid_orders.assign(
        late=100.0 * (valid_orders.delay_days > 0)
    ).groupby(["country", "city"])
    expected = pd.concat(
        [
            by_location.size(),
            by_location[["late", "delivery_duration_days", "rating"]].mean(),
        ],
        axis=1,
    )
    result = locations.location_service_segments(spark, sample)
    assert_same_rows(
        result.drop("segment"),
        expected[expected[0] >= 5].reset_index().itertuples(index=False),
    )

    features = result.toPandas().set_index("segment")[
        ["late_pct", "avg_duration_days", "avg_rating"]
    ]
    scaled = (features - features.mean()) / features.std()
    assert set(scaled.index) == {0, 1, 2, 3}
    centroid_offsets = scaled - scaled.groupby("segment").transform("mean")
    assert (
        np.square(centroid_offsets).sum().sum() <= 0.55 * np.square(scaled).sum().sum()
    )


@pytest.mark.parametrize("cities", ["", "A", "AB"])
def test_locations_with_identical_features_share_a_segment(spark, cities):
    orders = make_df(
        spark,
        CAR_ORDERS,
        [order(key, city=city) for key, city in enumerate(cities * 5 + "Z" * 4)],
    )
    assert_same_rows(
        locations.cluster_locations_by_service(orders).select("city", "segment"),
        [(city, 0) for city in cities],
    )


def test_spelling_clusters_use_character_edit_distance_without_transpositions(spark):
    names = [
        "Île",
        "Ile",
        "Ile",
        "Il😀",
        "Abc",
        "Bac",
        *("x" * length for length in range(4, 40)),
    ]
    orders = make_df(
        spark, CAR_ORDERS, [order(key, city=city) for key, city in enumerate(names)]
    )
    clusters = (
        locations.cluster_city_spellings(orders)
        .select("usual_city", "cluster_size", "cluster_orders")
        .distinct()
    )
    assert_same_rows(
        clusters, [("Ile", 3, 4), ("Abc", 1, 1), ("Bac", 1, 1), ("xxxx", 36, 36)]
    )


def test_predicts_transport_mode_for_notes_with_new_wording(spark, sample):
    notes = (
        pd.read_parquet(f"{sample}/order_notes.parquet")
        .drop_duplicates("note_id")
        .set_index("note_id")
    )
    texts = notes.record.fillna("").str.replace(r"(?a)\s+", " ", regex=True)
    labels = texts.str.extract(r"dispatch via ([A-Za-z ]+)\.")[0].str.lower()
    actual = (
        texts[labels.isna()].str.extract(r"transfer by ([A-Za-z ]+)\.")[0].str.lower()
    )
    actual = actual[actual.isin(labels.dropna())]
    predicted = (
        wording.recover_transport_mode(spark, sample)
        .toPandas()
        .set_index("note_id")
        .predicted_mode
    )
    assert sorted(predicted.index) == sorted(
        texts.index[labels.isna() & (texts.str.strip(" ") != "")]
    )
    assert predicted.isin(labels.dropna()).all()
    assert (predicted[actual.index] == actual).mean() >= 0.95


@pytest.mark.parametrize(
    ("known", "expected"), [([], None), ([(1, None, make_order_text())], "air cargo")]
)
def test_out_of_vocabulary_note_falls_back_to_most_frequent_mode(
    spark, tmp_path, known, expected
):
    notes = [
        *known,
        (2, None, "Zzz"),
        (2, None, "Zzz"),
        (3, None, " \n"),
        (4, None, None),
    ]
    data_dir = write_data(tmp_path, order_notes=notes)
    assert_same_rows(wording.recover_transport_mode(spark, data_dir), [(2, expected)])
