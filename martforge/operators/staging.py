"""Staging models: rename source columns and add derived keys and amounts.

They are projections only (no shuffle); the optimizer drops any derived
column a downstream model does not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions import cents_to_dollars, discount_rate, surrogate_key


def stg_customers(customers: DataFrame) -> DataFrame:
    """``id`` becomes ``customer_id``; names are kept as stored; ``surr_col``
    hashes the two names (see ``surrogate_key``)."""
    return customers.select(
        F.col("id").alias("customer_id"),
        "first_name",
        "last_name",
        surrogate_key("first_name", "last_name").alias("surr_col"),
    )


def stg_orders(orders: DataFrame) -> DataFrame:
    """``id`` becomes ``order_id`` and ``user_id`` ``customer_id``; the load
    time is dropped.  Re-delivered orders stay as separate rows."""
    return orders.select(
        F.col("id").alias("order_id"),
        F.col("user_id").alias("customer_id"),
        "order_date",
        "state",
    )


def stg_payments(payments: DataFrame) -> DataFrame:
    """Payments with exact dollar amounts and the method's discount rate.

    ``discount_percent`` is a fraction (0.05 is 5 %) and is applied to
    nothing; the batch time is dropped.
    """
    return payments.select(
        F.col("id").alias("payment_id"),
        "order_id",
        "payment_method",
        "state",
        F.col("created").alias("created_at"),
        cents_to_dollars("amount").alias("amount"),
        discount_rate("payment_method").alias("discount_percent"),
    )


# DuckDB statements over the raw tables that state what each staging model
# returns; the tests compare the models with them.
STG_CUSTOMERS_SQL = """
select id as customer_id, first_name, last_name,
       md5(coalesce(cast(first_name as varchar), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(cast(last_name as varchar), '_dbt_utils_surrogate_key_null_')) as surr_col
from shop_customers
"""

STG_ORDERS_SQL = """
select id as order_id, user_id as customer_id, order_date, state from shop_orders
"""

STG_PAYMENTS_SQL = """
select id as payment_id, order_id, payment_method, state, created as created_at,
       cast(amount * 0.01 as decimal(38,6)) as amount,
       cast(case when payment_method = 'coupon' then 0.05 else 0.00 end as decimal(10,2))
           as discount_percent
from payments
"""
