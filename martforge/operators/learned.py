"""Learned analyses: return risk per order, a daily order-volume forecast and
unusual claim amounts.

Features are built with DataFrame aggregations and joins; the models are
Spark ML estimators, trained and applied on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from martforge.operators.claims import claims_with_providers
from martforge.operators.marts import RETURNED_STATES
from martforge.session import materialize

# States of orders whose outcome is still open.
OPEN_STATES = ("placed", "shipped")

# Features of the return-risk model, all numeric.
RETURN_FEATURES = (
    "n_payments",
    "paid_dollars",
    "failed_share",
    "coupon_share",
    "n_methods",
    "customer_other_orders",
    "customer_other_return_rate",
    "days_since_first_order",
    "known_customer",
)


def return_features(customers: DataFrame, latest_orders: DataFrame, latest_payments: DataFrame) -> DataFrame:
    """One row per current order with its label (returned or return pending)
    and features from its payments and its customer's other orders.

    The customer's return rate leaves the order itself out, so the label
    never leaks into its own features.  An order that is still placed or shipped
    is not ``settled``: it may yet be returned, so no rate counts it as kept."""
    pay = latest_payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias("cents"),
        F.avg((F.col("state") == "failed").cast("double")).alias("failed_share"),
        F.avg((F.col("payment_method") == "coupon").cast("double")).alias("coupon_share"),
        F.countDistinct("payment_method").alias("n_methods"),
    )
    returned = F.coalesce(F.col("state").isin(*RETURNED_STATES), F.lit(False)).cast("int")
    orders = latest_orders.select(
        F.col("id").alias("order_id"), F.col("user_id").alias("customer_id"), "order_date", returned.alias("label"),
        F.coalesce(~F.col("state").isin(*OPEN_STATES), F.lit(False)).cast("int").alias("settled"),
    )
    per_customer = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("c_orders"),
        F.sum("settled").alias("c_settled"),
        F.sum("label").alias("c_returned"),
        F.min("order_date").alias("c_first"),
    )
    known = customers.select(F.col("id").alias("customer_id"), F.lit(1.0).alias("known_customer"))
    joined = (
        orders.join(pay, "order_id", "left")
        .join(per_customer, "customer_id", "left")
        .join(known, "customer_id", "left")
    )
    others = F.coalesce(F.col("c_orders"), F.lit(1)) - 1
    settled_others = F.col("c_settled") - F.col("settled")
    return joined.select(
        "order_id",
        "customer_id",
        F.col("label").cast(DoubleType()).alias("label"),
        (F.col("settled") == 1).alias("settled"),
        F.coalesce("n_payments", F.lit(0)).cast(DoubleType()).alias("n_payments"),
        (F.coalesce("cents", F.lit(0)) / 100.0).cast(DoubleType()).alias("paid_dollars"),
        F.coalesce("failed_share", F.lit(0.0)).alias("failed_share"),
        F.coalesce("coupon_share", F.lit(0.0)).alias("coupon_share"),
        F.coalesce("n_methods", F.lit(0)).cast(DoubleType()).alias("n_methods"),
        others.cast(DoubleType()).alias("customer_other_orders"),
        F.when(settled_others > 0, (F.col("c_returned") - F.col("label")) / settled_others).otherwise(0.0).alias(
            "customer_other_return_rate"
        ),
        F.coalesce(F.datediff("order_date", "c_first"), F.lit(0)).cast(DoubleType()).alias("days_since_first_order"),
        F.coalesce("known_customer", F.lit(0.0)).alias("known_customer"),
    )


def fit_return_model(features: DataFrame, reg: float = 0.01):
    """Logistic regression over the settled orders of ``features``."""
    assembler = VectorAssembler(inputCols=list(RETURN_FEATURES), outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, standardization=True, maxIter=25)
    return Pipeline(stages=[assembler, lr]).fit(features.where("settled"))


def score_returns(model, features: DataFrame) -> DataFrame:
    """``order_id, customer_id, return_probability, is_returned``."""
    scored = model.transform(features)
    return scored.select(
        "order_id",
        "customer_id",
        vector_to_array("probability")[1].alias("return_probability"),
        (F.col("label") == 1.0).alias("is_returned"),
    )


def return_risk_scores(customers: DataFrame, latest_orders: DataFrame, latest_payments: DataFrame) -> DataFrame:
    """Score every current order's chance of being returned, learned from the
    settled ones."""
    features = materialize(return_features(customers, latest_orders, latest_payments))
    return score_returns(fit_return_model(features), features)


# --- order volume forecast -------------------------------------------------


def daily_order_counts(latest_orders: DataFrame) -> DataFrame:
    """Current orders per order date (days without orders are absent)."""
    return latest_orders.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.count(F.lit(1)).cast(DoubleType()).alias("orders")
    )


# Calendar indicators; the first weekday and month are the model's base.  All are
# there whatever the history covers, so any later month can be forecast.
WEEKDAYS, MONTHS = range(2, 8), range(2, 13)


def _calendar_features(df: DataFrame, origin: dt.date) -> DataFrame:
    t = F.datediff("order_date", F.lit(origin)).cast(DoubleType()) / 365.25
    return df.select(
        "*",
        t.alias("t"),
        (t * t).alias("t2"),
        *[(F.dayofweek("order_date") == d).cast(DoubleType()).alias(f"weekday_{d}") for d in WEEKDAYS],
        *[(F.month("order_date") == m).cast(DoubleType()).alias(f"month_{m}") for m in MONTHS],
    )


def fit_volume_model(daily: DataFrame, origin: dt.date):
    calendar = [f"weekday_{d}" for d in WEEKDAYS] + [f"month_{m}" for m in MONTHS]
    assembler = VectorAssembler(inputCols=["t", "t2", *calendar], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="orders", regParam=0.0)
    return Pipeline(stages=[assembler, lr]).fit(_calendar_features(daily, origin))


def order_volume_forecast(spark: SparkSession, latest_orders: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast of daily current-order counts for the ``horizon_days`` after
    the last order date: ``forecast_date, predicted_orders``.

    A linear model over trend, day of week and month is fitted to the daily
    counts (days without orders count as 0 within the observed range).  Without
    any dated order there is no forecast row."""
    # One row a day: stored, because the fit reads it many times.
    counts = materialize(daily_order_counts(latest_orders))
    first, last = counts.agg(F.min("order_date"), F.max("order_date")).first()
    if first is None:
        return spark.createDataFrame([], "forecast_date date, predicted_orders double")
    days = spark.range((last - first).days + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("order_date")
    )
    daily = days.join(counts, "order_date", "left").select(
        "order_date", F.coalesce("orders", F.lit(0.0)).alias("orders")
    )
    model = fit_volume_model(daily, first)
    future = spark.range(1, horizon_days + 1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("order_date")
    )
    predicted = model.transform(_calendar_features(future, first))
    return predicted.select(
        F.col("order_date").alias("forecast_date"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_orders"),
    )


# --- claim amount anomalies --------------------------------------------------

# A claim is unusual when its robust z-score against its group exceeds this.
ANOMALY_THRESHOLD = 3.5
# Claims at which a provider's own amounts weigh as much as its specialty's.
SPECIALTY_WEIGHT = 30
_MAD_SCALE = 0.6745


def _median(value) -> Column:
    return F.percentile_approx(value, 0.5, 10_000).cast(DoubleType())


def claim_amount_anomalies(latest_claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Every current claim of a known provider scored against a learned
    baseline: median, median absolute deviation, robust z-score and a flag
    above ``ANOMALY_THRESHOLD``.

    The baseline blends the provider's own amounts with those of its specialty.
    ``provider_weight``, the provider's share, grows smoothly with its claims:
    n / (n + ``SPECIALTY_WEIGHT``).  Claims without an amount are left out."""
    x = F.col("claim_amount").cast(DoubleType())
    keys = ["provider_id", "specialty_key"]
    claims = materialize(
        claims_with_providers(latest_claims, providers)
        .where(F.col("claim_amount").isNotNull())
        .withColumn("specialty_key", F.coalesce(F.col("specialty"), F.lit("\u0000none")))
    )
    # Specialty figures reach the claims through one row per provider, so no
    # shuffle of claims is keyed by the few specialties.
    by_specialty = claims.groupBy("specialty_key").agg(_median("claim_amount").alias("s_median"))
    by_provider = claims.groupBy(*keys).agg(_median("claim_amount").alias("p_median"), F.count(F.lit(1)).alias("n"))
    medians = materialize(by_provider.join(by_specialty, "specialty_key"))
    measured = claims.join(medians, keys)
    p_mad = measured.groupBy(*keys).agg(_median(F.abs(x - F.col("p_median"))).alias("p_mad"))
    s_mad = measured.groupBy("specialty_key").agg(_median(F.abs(x - F.col("s_median"))).alias("s_mad"))
    weight = F.col("n") / (F.col("n") + SPECIALTY_WEIGHT)
    baseline = (
        medians.join(p_mad, keys)
        .join(s_mad, "specialty_key")
        .select(
            *keys,
            weight.alias("provider_weight"),
            (weight * F.col("p_median") + (1 - weight) * F.col("s_median")).alias("baseline_median"),
            (weight * F.col("p_mad") + (1 - weight) * F.col("s_mad")).alias("baseline_mad"),
        )
    )
    off = x - F.col("baseline_median")
    z = F.when(F.col("baseline_mad") > 0, _MAD_SCALE * off / F.col("baseline_mad")).otherwise(
        F.when(off == 0, F.lit(0.0)).otherwise(F.lit(float("inf")) * F.signum(off))
    )
    return claims.join(baseline, keys).select(
        "claim_id",
        "provider_id",
        "provider_name",
        "specialty",
        "claim_amount",
        "provider_weight",
        "baseline_median",
        "baseline_mad",
        z.alias("robust_z"),
        (F.abs(z) > ANOMALY_THRESHOLD).alias("is_anomaly"),
    )
