"""Generalised linear models for predicting late delivery, delivery duration and order rating.

All features are categorical, so training scans the orders once and aggregates them into one weighted
row per feature combination. The solver iterates only over the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.measures import has_five_point_rating
from orderlake.models.store import save_model
from orderlake.sources.datasets import CAR_ORDERS
from orderlake.sources.scratch import materialize
from orderlake.sources.warehouse import Warehouse

# Orders placed before this date are used as training data.
DEFAULT_CUTOFF = date(2024, 7, 1)

# Each feature value uses the coefficient of its hash bucket. This many buckets per value keeps collisions rare.
_HASH_BUCKETS_PER_VALUE = 200
# Caps the coefficient vector that the solver broadcasts. Past the cap, collisions increase but no value is dropped.
_MAX_HASH_BUCKETS = 2**21
# Ridge penalty, expressed as a number of orders. Shrinks the coefficients of rare feature values.
_PRIOR_ORDERS = 3


@dataclass(frozen=True)
class Predictor:
    """Model specification for one target. `outcome` and `features` are SQL expressions over the clean orders."""

    name: str
    outcome: str
    features: tuple[str, ...]
    lowest: float
    highest: float = float("inf")
    family: str = "gaussian"

    def train(self, orders: DataFrame) -> PipelineModel | None:
        """Fit a model on orders with a non-null outcome. Return None if there are no such orders."""
        label = F.expr(self.outcome).cast("double")
        feature_cols = [f"feature_{index}" for index in range(len(self.features))]
        training_df = materialize(
            orders.filter(label.isNotNull())
            .groupBy(
                [
                    F.expr(feature).alias(name)
                    for feature, name in zip(self.features, feature_cols)
                ]
            )
            .agg(F.count("*").alias("orders"), F.avg(label).alias("label"))
        )
        n_values = sum(F.approx_count_distinct(name) + 1 for name in feature_cols)
        n_orders, label_varies, n_values = training_df.agg(
            F.sum("orders"), F.min("label") < F.max("label"), n_values
        ).first()
        if not n_orders:
            return None
        # Disable standardisation so that the penalty shrinks the coefficients of rare values the most.
        params = {
            "weightCol": "orders",
            "regParam": _PRIOR_ORDERS / n_orders,
            "standardization": False,
            "tol": 1e-5,
        }
        # Logistic regression only approaches an all-zero label asymptotically; linear regression fits it exactly.
        if self.family == "binomial" and label_varies:
            labels_expr = "inline(array(struct(1D, orders * label), struct(0D, orders * (1 - label)))) AS (label, orders)"
            training_df = training_df.selectExpr(*feature_cols, labels_expr)
            estimator = LogisticRegression(**params)
        else:
            estimator = LinearRegression(solver="l-bfgs", **params)
        n_buckets = min(_HASH_BUCKETS_PER_VALUE * n_values, _MAX_HASH_BUCKETS)
        encoder = HashingTF(
            inputCol="traits", outputCol="features", numFeatures=n_buckets
        )
        return Pipeline(stages=[encoder, estimator]).fit(
            training_df.withColumn("traits", _feature_tokens(feature_cols))
        )

    def score(self, model: PipelineModel | None, orders: DataFrame) -> DataFrame:
        """Add the prediction as the column `self.name`. It is null only if `model` is None."""
        if model is None:
            return orders.withColumn(self.name, F.lit(None).cast("double"))
        scored_df = model.transform(
            orders.withColumn("traits", _feature_tokens(self.features))
        )
        prediction = (
            vector_to_array("probability")[1]
            if "probability" in scored_df.columns
            else F.col("prediction")
        )
        clipped = F.least(
            F.greatest(prediction, F.lit(self.lowest)), F.lit(self.highest)
        )
        return scored_df.select(*orders.columns, clipped.alias(self.name))


def _feature_tokens(features: Sequence[str]) -> Column:
    """Encode the features as an array of `index=value` tokens, such as `0=Rail`."""
    return F.array(
        [
            F.concat_ws("=", F.lit(index), F.expr(feature))
            for index, feature in enumerate(features)
        ]
    )


_ORDER_TIME_FEATURES = (
    "transport_mode",
    "country",
    "vehicle_brand",
    "month(order_date)",
    "inventory_verified",
    "payment_confirmed",
)
# Use log-scale buckets, since each additional day of delay has less effect on the rating.
_DELAY_BUCKET = "floor(3 * log2(1 + if(delay_days < 0, 0D, delay_days)))"
_VALID_DURATION = "if(delivery_duration_days >= 0, delivery_duration_days, null)"

LATENESS = Predictor(
    "late_probability",
    "is_late_delivery",
    _ORDER_TIME_FEATURES,
    0.0,
    1.0,
    family="binomial",
)
DURATION = Predictor("estimated_days", _VALID_DURATION, _ORDER_TIME_FEATURES, 0.0)
RATING = Predictor(
    "estimated_rating",
    "rating",
    (_DELAY_BUCKET, "vehicle_brand", "transport_mode"),
    1.0,
    5.0,
)


def predict_later_orders(
    warehouse: Warehouse, predictor: Predictor, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Train on orders placed before `cutoff`, save the model, and score the remaining orders."""
    is_training = F.col("order_date") < F.lit(cutoff)
    model = predictor.train(orders.filter(is_training))
    if model is not None:
        save_model(warehouse, predictor.name, model)
    return predictor.score(model, orders.filter(~is_training)).select(
        "order_key", predictor.name
    )


def estimate_ratings(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on rated orders placed before `cutoff` and predict ratings for the remaining orders."""
    flagged_df = orders.withColumn("rated", has_five_point_rating())
    is_training = F.col("rated") & (F.col("order_date") < F.lit(cutoff))
    model = RATING.train(flagged_df.filter(is_training))
    return RATING.score(model, flagged_df.filter(~is_training)).select(
        "order_key", "rated", RATING.name
    )


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on historical orders and predict the probability that each new order is late.

    Saves the model and returns one row per order placed on or after `cutoff`, with its `late_probability`.
    """
    return predict_later_orders(
        Warehouse.of_session(spark), LATENESS, CAR_ORDERS.read(spark, data_dir), cutoff
    )


def delivery_duration_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on historical orders and predict how many days each new order will take to ship.

    Saves the model and returns one row per order placed on or after `cutoff`, with its `estimated_days`.
    """
    return predict_later_orders(
        Warehouse.of_session(spark), DURATION, CAR_ORDERS.read(spark, data_dir), cutoff
    )


def missing_rating_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict five-point ratings for unrated and recent orders from historical ratings.

    Returns one row per order outside the training set. Rows flagged `rated` can serve as a holdout set.
    """
    return estimate_ratings(CAR_ORDERS.read(spark, data_dir), cutoff)
