"""Reports over the current state of orders and payments.

All of them aggregate before they join, so both join inputs hold one row per
key and a hot customer or order is absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from martforge.functions import cents_to_dollars
from martforge.operators import current, marts, staging
from martforge.operators.households import address_form
from martforge.operators.marts import RETURNED_STATES


def order_analytics_current(customers: DataFrame, latest_orders: DataFrame, latest_payments: DataFrame) -> DataFrame:
    """The reporting table over current versions: each order and payment
    once, in its latest state; ``number_of_orders`` counts distinct orders."""
    orders = staging.stg_orders(latest_orders)
    dim = marts.dim_customers(staging.stg_customers(customers), orders)
    fct = marts.fct_orders(orders, staging.stg_payments(latest_payments))
    return marts.order_analytics(fct, dim)


def order_totals(latest_orders: DataFrame, latest_payments: DataFrame) -> DataFrame:
    """One row per current order with its number of payments (any state) and
    the exact dollars of its completed payments (0 when none)."""
    completed = (F.col("state") == "completed") & F.col("amount").isNotNull()
    per_order = latest_payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum(F.when(completed, F.col("amount").cast(DecimalType(38, 0)))).alias("cents"),
    )
    orders = latest_orders.select(
        F.col("id").alias("order_id"), F.col("user_id").alias("customer_id"), "order_date", "state"
    )
    return orders.join(per_order, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        "state",
        F.coalesce(F.col("n_payments"), F.lit(0).cast(LongType())).alias("n_payments"),
        F.coalesce(cents_to_dollars("cents"), F.lit(0).cast(DecimalType(38, 6))).alias("collected_amount"),
    )


def customer_lifetime_value(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Each customer with the number of their current orders and the dollars
    collected from them (0 when none)."""
    per_customer = totals.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("number_of_orders"),
        F.sum("collected_amount").alias("value"),
    )
    return (
        customers.select(F.col("id").alias("customer_id"), "first_name", "last_name")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id",
            "first_name",
            "last_name",
            F.coalesce(F.col("number_of_orders"), F.lit(0).cast(LongType())).alias("number_of_orders"),
            F.coalesce(F.col("value"), F.lit(0)).cast(DecimalType(38, 6)).alias("lifetime_value"),
        )
    )


def top_customers_by_value(clv: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the greatest lifetime value, ties broken by
    smaller id, ranked from 1.  The limit is taken per partition first, so
    only ``k`` rows per partition ever move."""
    top = clv.orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc()).limit(k)
    # The ranking window sees only the k rows kept above.
    w = Window.orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(w).cast(IntegerType()).alias("rank"), "customer_id", "lifetime_value"
    )


def monthly_orders_by_state(latest_orders: DataFrame) -> DataFrame:
    """Current orders per month of order date and exact state."""
    return (
        latest_orders.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("order_month"), "state")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def payment_method_mix(latest_payments: DataFrame) -> DataFrame:
    """Per month of payment and exact method: count, exact dollars and the
    share of the month's payments."""
    per = (
        latest_payments.where(F.col("created").isNotNull())
        .groupBy(F.trunc("created", "month").alias("payment_month"), "payment_method")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum(F.col("amount").cast(DecimalType(38, 0))).alias("cents"),
        )
    )
    month_total = F.sum("payments").over(Window.partitionBy("payment_month"))
    return per.select(
        "payment_month",
        "payment_method",
        "payments",
        cents_to_dollars("cents").alias("amount"),
        (F.col("payments").cast("double") / month_total.cast("double")).alias("share"),
    )


def customer_cohorts(latest_orders: DataFrame) -> DataFrame:
    """Customers of each first-order month ordering again ``months_since``
    calendar months later, with the cohort's size.

    Orders are reduced to distinct (customer, month) pairs first; the window
    that finds each customer's first month then sees at most one row per
    month of history."""
    pairs = (
        latest_orders.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
        .select("user_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    with_cohort = pairs.select("user_id", "month", cohort.alias("cohort_month"))
    months = (
        (F.year("month") - F.year("cohort_month")) * 12 + (F.month("month") - F.month("cohort_month"))
    ).cast(IntegerType())
    counts = with_cohort.groupBy("cohort_month", months.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.select("cohort_month", "months_since", "customers", size.alias("cohort_size"))


def customer_return_rates(latest_orders: DataFrame) -> DataFrame:
    """Per customer id: current orders, returned ones and the returned share."""
    returned = F.col("state").isin(*RETURNED_STATES)
    agg = latest_orders.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(returned).alias("returned_orders"),
    )
    return agg.select(
        "customer_id",
        "orders",
        F.col("returned_orders").cast(LongType()).alias("returned_orders"),
        (F.col("returned_orders").cast("double") / F.col("orders").cast("double")).alias("return_rate"),
    )


def current_addresses(addresses: DataFrame) -> DataFrame:
    """Each customer's most recently updated address (ties go to the larger
    address id) with its cleaned comparison form, for mailing lists and
    household reports.  Customers without addresses are absent."""
    latest = current.latest_versions(addresses, "customer_id", "updated_at", ("address_id",))
    return latest.select(
        "customer_id",
        "address_id",
        "address",
        "city",
        "postal_code",
        "updated_at",
        address_form("address").alias("address_form"),
    )


def orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments whose order id is NULL or names no order, unchanged.

    The distinct order ids are the hashed side: payments pass by unsorted, so an order
    with a large share of them takes no more memory than others."""
    ids = orders.select(F.col("id").alias("order_id")).where(F.col("order_id").isNotNull()).distinct()
    return payments.join(ids.hint("shuffle_hash"), "order_id", "left_anti").select(*payments.columns)


def orders_without_customer(stg_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Staged orders whose customer id is NULL or names no customer."""
    ids = customers.select(F.col("id").alias("customer_id")).where(F.col("customer_id").isNotNull()).distinct()
    return stg_orders.join(ids, "customer_id", "left_anti").select(*stg_orders.columns)


ORDER_TOTALS_SQL = """
with lo as (select * from (select *, row_number() over (partition by id order by _etl_loaded_at desc) rn
                           from shop_orders) where rn = 1),
lp as (select * from (select *, row_number() over (partition by id order by _batched_at desc) rn
                      from payments) where rn = 1),
pp as (select order_id, count(*) as n_payments,
              sum(case when state = 'completed' and amount is not null then amount end) as cents
       from lp where order_id is not null group by 1)
select lo.id as order_id, lo.user_id as customer_id, lo.order_date, lo.state,
       coalesce(pp.n_payments, 0) as n_payments,
       cast(coalesce(pp.cents, 0) * 0.01 as decimal(38,6)) as collected_amount
from lo left join pp on lo.id = pp.order_id
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
with t as (""" + ORDER_TOTALS_SQL + """),
pc as (select customer_id, count(*) as n, sum(collected_amount) as v from t
       where customer_id is not null group by 1)
select c.id as customer_id, c.first_name, c.last_name, coalesce(pc.n, 0) as number_of_orders,
       cast(coalesce(pc.v, 0) as decimal(38,6)) as lifetime_value
from shop_customers c left join pc on c.id = pc.customer_id
"""

TOP_CUSTOMERS_BY_VALUE_SQL = """
with clv as (""" + CUSTOMER_LIFETIME_VALUE_SQL + """)
select cast(row_number() over (order by lifetime_value desc, customer_id) as integer) as rank,
       customer_id, lifetime_value
from clv order by lifetime_value desc, customer_id limit 100
"""

MONTHLY_ORDERS_BY_STATE_SQL = """
with lo as (select * from (select *, row_number() over (partition by id order by _etl_loaded_at desc) rn
                           from shop_orders) where rn = 1)
select cast(date_trunc('month', order_date) as date) as order_month, state, count(*) as orders
from lo where order_date is not null group by 1, 2
"""

PAYMENT_METHOD_MIX_SQL = """
with lp as (select * from (select *, row_number() over (partition by id order by _batched_at desc) rn
                           from payments) where rn = 1),
g as (select cast(date_trunc('month', created) as date) as payment_month, payment_method,
             count(*) as payments, sum(amount) as cents
      from lp where created is not null group by 1, 2)
select payment_month, payment_method, payments, cast(cents * 0.01 as decimal(38,6)) as amount,
       payments / sum(payments) over (partition by payment_month) as share
from g
"""

CUSTOMER_COHORTS_SQL = """
with lo as (select * from (select *, row_number() over (partition by id order by _etl_loaded_at desc) rn
                           from shop_orders) where rn = 1),
p as (select distinct user_id, cast(date_trunc('month', order_date) as date) as m
      from lo where user_id is not null and order_date is not null),
c as (select user_id, m, min(m) over (partition by user_id) as cohort_month from p),
g as (select cohort_month,
             cast((year(m) - year(cohort_month)) * 12 + month(m) - month(cohort_month) as integer)
                 as months_since,
             count(distinct user_id) as customers
      from c group by 1, 2)
select g.cohort_month, g.months_since, g.customers, s.cohort_size
from g join (select cohort_month, count(distinct user_id) as cohort_size from c group by 1) s
  using (cohort_month)
"""

CUSTOMER_RETURN_RATES_SQL = """
with lo as (select * from (select *, row_number() over (partition by id order by _etl_loaded_at desc) rn
                           from shop_orders) where rn = 1)
select user_id as customer_id, count(*) as orders,
       count(*) filter (where state in ('returned', 'return_pending')) as returned_orders,
       (count(*) filter (where state in ('returned', 'return_pending'))) / count(*) as return_rate
from lo where user_id is not null group by 1
"""

ORPHAN_PAYMENTS_SQL = """
select p.* from payments p
where p.order_id is null or not exists (select 1 from shop_orders o where o.id = p.order_id)
"""

ORDERS_WITHOUT_CUSTOMER_SQL = """
select id as order_id, user_id as customer_id, order_date, state from shop_orders o
where o.user_id is null or not exists (select 1 from shop_customers c where c.id = o.user_id)
"""


def _on_latest(sql: str) -> str:
    """Rewrite a statement over the raw order and payment tables to run over
    their current versions."""
    latest = (
        "with latest_shop_orders as (" + LATEST_ORDERS_SQL_BODY + "), "
        "latest_payments as (" + LATEST_PAYMENTS_SQL_BODY + ")\n"
    )
    body = sql.replace("from shop_orders", "from latest_shop_orders").replace(
        "left join payments p", "left join latest_payments p"
    )
    stripped = body.lstrip()
    if stripped.startswith("with "):
        return latest + ", " + stripped[len("with "):]
    return latest + body


LATEST_ORDERS_SQL_BODY = (
    "select id, user_id, order_date, state, _etl_loaded_at from (select *, row_number() over "
    "(partition by id order by _etl_loaded_at desc) as rn from shop_orders) where rn = 1"
)
LATEST_PAYMENTS_SQL_BODY = (
    "select id, order_id, payment_method, state, amount, created, _batched_at from (select *, "
    "row_number() over (partition by id order by _batched_at desc) as rn from payments) where rn = 1"
)

ORDER_ANALYTICS_CURRENT_SQL = _on_latest(marts.ORDER_ANALYTICS_SQL)

DIM_CUSTOMERS_CURRENT_SQL = _on_latest(marts.DIM_CUSTOMERS_SQL)

CURRENT_ADDRESSES_SQL = """
select customer_id, address_id, address, city, postal_code, updated_at from (
  select *, row_number() over (partition by customer_id order by updated_at desc, address_id desc) as rn
  from customer_addresses) where rn = 1
"""
