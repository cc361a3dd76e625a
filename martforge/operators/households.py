"""Household grouping: customers linked, directly or through others, by a
shared cleaned address and postal code.

Every customer is linked to the first one at each of their addresses, so there
are no more links than addresses, and households are the connected components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions import standardize_address_column
from martforge.operators.components import connected_components


def address_form(address: Column | str) -> Column:
    """Strict cleaned address with outer spaces trimmed and inner runs of
    spaces collapsed to one."""
    cleaned = standardize_address_column(address, strict=True)
    return F.trim(F.regexp_replace(cleaned, " +", " "))


def household_groups(addresses: DataFrame) -> DataFrame:
    """One row per customer of ``addresses``: ``customer_id, household_id``
    (the smallest customer id of the household) and ``household_size``.
    Customers without a usable address (NULL address or postal code) form
    their own household."""
    usable = addresses.where(F.col("address").isNotNull() & F.col("postal_code").isNotNull()).select(
        "customer_id", address_form("address").alias("form"), "postal_code"
    )
    usable = usable.distinct()
    first = usable.groupBy("form", "postal_code").agg(F.min("customer_id").alias("first"))
    links = usable.join(first, ["form", "postal_code"]).select("customer_id", "first")
    labels = connected_components(links, "customer_id", "first").toDF("customer_id", "label")
    customers = addresses.select("customer_id").distinct()
    assigned = customers.join(labels, "customer_id", "left").select(
        "customer_id", F.coalesce("label", "customer_id").alias("household_id")
    )
    sizes = assigned.groupBy("household_id").agg(F.count(F.lit(1)).alias("household_size"))
    return assigned.join(sizes, "household_id", "inner").select("customer_id", "household_id", "household_size")


def household_claims(addresses: DataFrame, patient_addresses: DataFrame, latest_claims: DataFrame) -> DataFrame:
    """Households of customers with the insurer's patients who live at one of their
    addresses: ``household_id, household_size, patients, claims, total_claim_amount``.

    A patient counts once, however many customers or addresses of the household match.
    Claims are added up for each patient first, so the address match meets one row for
    each.  Patients without a full address, or at one that no customer has, are left out.
    """

    def places(rows: DataFrame, *columns: str) -> DataFrame:
        usable = rows.where(F.col("address").isNotNull() & F.col("postal_code").isNotNull())
        return usable.select(*columns, address_form("address").alias("form"), "postal_code").distinct()

    # Customers at one address share a household, so each address has one.
    homes = places(addresses, "customer_id").join(household_groups(addresses), "customer_id")
    homes = homes.select("form", "postal_code", "household_id", "household_size").distinct()
    claimed = latest_claims.groupBy("patient_id").agg(F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("amount"))
    patients = places(patient_addresses, "patient_id").join(homes, ["form", "postal_code"])
    patients = patients.select("patient_id", "household_id", "household_size").distinct().join(claimed, "patient_id", "left")
    return patients.groupBy("household_id", "household_size").agg(
        F.count(F.lit(1)).alias("patients"),
        F.coalesce(F.sum("claims"), F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("total_claim_amount"),
    )
