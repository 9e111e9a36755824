"""Forecast monthly orders per brand.

A single brand's monthly counts are too noisy to estimate seasonality, so the forecast is top-down. The market total
is projected from the same month in prior years, scaled by year-over-year growth, and allocated to brands by their
recent market share.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import month_number, month_start
from orderlake.models.predictors import DEFAULT_CUTOFF
from orderlake.sources.datasets import CAR_ORDERS
from orderlake.sources.scratch import materialize

# Exponential decay per year for the weights used to estimate seasonality and growth.
_YEAR_DECAY = 0.6
# Exponential decay per month for the weights used to estimate a brand's market share.
_SHARE_DECAY = 0.88


def forecast_brands(
    orders: DataFrame, cutoff: date, months_ahead: int = 6
) -> DataFrame:
    """Forecast monthly orders per brand starting with the month of `cutoff`, using only earlier months."""
    first_month = month_start(F.lit(cutoff))
    months_back = month_number(first_month) - month_number("order_date")
    past_orders = orders.filter(F.col("order_date") < first_month)
    history = materialize(
        past_orders.groupBy("vehicle_brand", months_back.alias("months_back")).count()
    )
    market_totals = dict(history.groupBy("months_back").agg(F.sum("count")).collect())

    min_lag = min(market_totals, default=0)
    weighted_market = sum(
        count * _SHARE_DECAY ** (lag - min_lag) for lag, count in market_totals.items()
    )
    weighted_brand = F.sum(
        F.col("count") * F.pow(F.lit(_SHARE_DECAY), F.col("months_back") - min_lag)
    )
    market_forecast = F.lit(
        [_forecast_market(market_totals, horizon) for horizon in range(months_ahead)]
    )
    return (
        history.groupBy("vehicle_brand")
        .agg((weighted_brand / weighted_market).alias("share"))
        .select(
            "vehicle_brand",
            "share",
            F.posexplode(market_forecast).alias("ahead", "market_orders"),
        )
        .select(
            "vehicle_brand",
            F.add_months(first_month, F.col("ahead")).alias("order_month"),
            (F.col("share") * F.col("market_orders")).alias("forecast_orders"),
        )
    )


def _forecast_market(market_totals: Mapping[int, int], horizon: int) -> float:
    """Forecast total orders `horizon` months after the cutoff month, from past totals keyed by lag in months."""
    counts = {
        lag: market_totals.get(lag, 0)
        for lag in range(1, max(market_totals, default=1) + 1)
    }

    def weighted_mean(values_by_lag: Mapping[int, float]) -> float:
        min_lag = min(values_by_lag)
        weights = {lag: _YEAR_DECAY ** ((lag - min_lag) // 12) for lag in values_by_lag}
        return sum(weights[lag] * value for lag, value in values_by_lag.items()) / sum(
            weights.values()
        )

    prior_year = {
        lag: counts[lag + 12] for lag in counts if counts[lag] and counts.get(lag + 12)
    }
    growth = (
        weighted_mean({lag: counts[lag] for lag in prior_year})
        / weighted_mean(prior_year)
        if prior_year
        else 1
    )
    same_month = {
        lag: count for lag, count in counts.items() if (lag + horizon) % 12 == 0
    }
    if not same_month:
        return weighted_mean(counts)
    # The seasonal mean blends several years, so compound growth over their weighted mean age.
    return weighted_mean(same_month) * growth ** weighted_mean(
        {lag: (lag + horizon) // 12 for lag in same_month}
    )


def brand_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each brand's monthly orders six months ahead.

    Returns one row per brand and month, starting with the month of `cutoff`. Orders from that month on are ignored.
    """
    return forecast_brands(CAR_ORDERS.read(spark, data_dir), cutoff)
