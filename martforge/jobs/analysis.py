"""Jobs for address clean-up, households and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import standardize_address
from martforge.jobs.shop import ShopModels
from martforge.operators import approx, claims, current, households
from martforge.sources import RawTables


def standardize_address_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address with all thirteen clean-up steps as columns."""
    addresses = RawTables(spark, tables_dir)["customer_addresses"].select("address_id", "address")
    return standardize_address(addresses, "address")


def standardize_address_strict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address cleaned without the in-word abbreviation step."""
    addresses = RawTables(spark, tables_dir)["customer_addresses"].select("address_id", "address")
    return standardize_address(addresses, "address", keep_steps=False, strict=True).select(
        "address_id", "standardized_address_final"
    )


def customer_household_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers grouped into households by shared cleaned address."""
    return households.household_groups(RawTables(spark, tables_dir)["customer_addresses"])


def household_claims_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insurance claims per household, for patients who live at a customer's address."""
    raw = RawTables(spark, tables_dir)
    return households.household_claims(raw["customer_addresses"], raw["patient_addresses"], current.latest_claims(raw["claims"]))


def approx_daily_distinct_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers ordering on each order date."""
    orders = ShopModels(spark, tables_dir).stg_orders
    return approx.approx_distinct_per_group(orders, "order_date", "customer_id", out="customers")


def approx_payment_amount_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payment dollars per method."""
    payments = ShopModels(spark, tables_dir).stg_payments
    return approx.approx_quantiles(payments, "payment_method", "amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_provider_median_claim_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median claim per provider name, with the exact count."""
    raw = RawTables(spark, tables_dir)
    joined = claims.claims_with_providers(raw["claims"], raw["providers"]).where(
        F.col("provider_name").isNotNull() & F.col("claim_amount").isNotNull()
    )
    return joined.groupBy("provider_name").agg(
        F.percentile_approx("claim_amount", 0.5, approx.QUANTILE_ACCURACY).alias("median_claim"),
        F.count("claim_amount").alias("claim_count"),
    )


def approx_specialty_claim_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of claims per specialty."""
    raw = RawTables(spark, tables_dir)
    joined = claims.claims_with_providers(raw["claims"], raw["providers"])
    return approx.approx_quantiles(joined, "specialty", "claim_amount", {"p50": 0.5, "p95": 0.95})


def approx_top_skus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty products with the most purchase events in the revenue feed."""
    revenue = RawTables(spark, tables_dir).source("revenue")
    return approx.top_items(revenue, "sku", "event_id", k=20)
