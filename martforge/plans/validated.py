"""Publish the reporting table from valid rows only, and set the others aside.

An order that is rejected takes its payments with it, and payments that sum to less
than nothing take their order.  What was rejected is kept whole, with every reason,
so that it can be mended and sent again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.operators import marts, reporting
from martforge.operators.current import LATEST_ORDERS_SQL, LATEST_PAYMENTS_SQL
from martforge.operators.quality import ACCEPTED_ORDER_STATES, ACCEPTED_PAYMENT_METHODS
from martforge.session import materialize
from martforge.sources import Workspace, publish_table
from martforge.sources.contract import publish_checked


def _reasons(checks: dict[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(failed, F.lit(reason)) for reason, failed in checks.items()]))


def _checks(required: tuple[str, ...], column: str, accepted: tuple[str, ...]) -> dict[str, Column]:
    nulls = {f"{c} is missing": F.col(c).isNull() for c in required}
    return nulls | {f"{column} is not accepted": F.col(column).isNotNull() & ~F.col(column).isin(*accepted)}


def validate(latest_orders: DataFrame, latest_payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``reasons``, all that speaks against a row; an accepted row has
    an empty list.

    An order needs a customer, a date and an accepted state, a payment an order, an
    accepted method, a state, a date and an amount.  A payment also fails with its
    order, and an order fails when its otherwise accepted payments sum to less than zero.
    """
    order_checks = _checks(("user_id", "order_date", "state"), "state", ACCEPTED_ORDER_STATES)
    payment_checks = _checks(("order_id", "payment_method", "state", "created", "amount"), "payment_method", ACCEPTED_PAYMENT_METHODS)
    orders = materialize(latest_orders.withColumn("own", _reasons(order_checks)))
    payments = materialize(latest_payments.withColumn("own", _reasons(payment_checks)))
    good = payments.where(F.size("own") == 0).groupBy(F.col("order_id").alias("id")).agg(F.sum(F.col("amount").cast("decimal(38,0)")).alias("total"))
    negative = F.when((F.size("own") == 0) & (F.col("total") < 0), F.array(F.lit("payments sum to less than zero"))).otherwise(F.array().cast("array<string>"))
    orders = materialize(orders.join(good, "id", "left").withColumn("reasons", F.concat("own", negative)).drop("own", "total"))
    state = orders.select(F.col("id").alias("order_id"), (F.size("reasons") == 0).alias("order_accepted"))
    # The join may meet an order with a large share of all payments; Spark can split the payments' side of it,
    # and hashing the orders leaves that side unsorted.
    joined = payments.join(state.hint("shuffle_hash"), "order_id", "left")
    of_order = (
        F.when(F.col("order_id").isNull() | F.coalesce("order_accepted", F.lit(False)), F.array().cast("array<string>"))
        .when(F.col("order_accepted").isNull(), F.array(F.lit("order is unknown")))
        .otherwise(F.array(F.lit("order is rejected")))
    )
    return orders, materialize(joined.withColumn("reasons", F.concat("own", of_order)).select(*latest_payments.columns, "reasons"))


def publish_validated_orders(ws: Workspace, customers: DataFrame, latest_orders: DataFrame, latest_payments: DataFrame) -> DataFrame:
    """Replace ``validated_order_analytics`` by the report over accepted rows, and
    ``quarantine`` by the others: ``kind``, ``id``, ``reasons`` and the ``row`` as JSON.
    Returns the published table."""
    orders, payments = validate(latest_orders, latest_payments)
    rejected = [
        df.where(F.size("reasons") > 0).select(
            F.lit(kind).alias("kind"), "id", "reasons", F.to_json(F.struct(*[c for c in df.columns if c != "reasons"])).alias("row")
        )
        for kind, df in (("order", orders), ("payment", payments))
    ]
    publish_table(rejected[0].union(rejected[1]), ws, "quarantine")
    accepted = [df.where(F.size("reasons") == 0).drop("reasons") for df in (orders, payments)]
    report = reporting.order_analytics_current(customers, *accepted)
    violations = publish_checked(ws.spark, report, ws, "validated_order_analytics").collect()
    if violations:
        raise ValueError(f"the report over accepted rows breaks its contract: {violations}")
    return ws.spark.table(ws.table("validated_order_analytics"))


# DuckDB statement over the raw tables stating what the published table holds.
VALIDATED_ORDERS_SQL = (
    f"""with latest_orders as ({LATEST_ORDERS_SQL}), latest_payments as ({LATEST_PAYMENTS_SQL}),
valid_orders as (select * from latest_orders where user_id is not null and order_date is not null
  and state in ('placed', 'shipped', 'completed', 'returned', 'return_pending')),
valid_payments as (select * from latest_payments where order_id in (select id from valid_orders) and state is not null
  and created is not null and amount is not null and payment_method in ('credit_card', 'coupon', 'bank_transfer', 'gift_card')),
accepted_orders as (select * from valid_orders where id not in (select order_id from valid_payments group by 1 having sum(amount) < 0)),
accepted_payments as (select * from valid_payments where order_id in (select id from accepted_orders)),
"""
    + marts.ORDER_ANALYTICS_SQL.replace("from shop_orders", "from accepted_orders")
    .replace("left join payments p", "left join accepted_payments p")
    .lstrip()
    .removeprefix("with ")
)
