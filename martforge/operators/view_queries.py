"""The models that are published as views, as SQL text.

A permanent view can only hold SQL, not a DataFrame plan.  Each function takes the
relations that it reads, as names or bracketed queries, and returns the same rows as
the DataFrame model of its name.
"""

from __future__ import annotations

from martforge.functions.columns import SURROGATE_KEY_NULL_MARKER


def stg_customers(customers: str) -> str:
    names = ", ".join(f"coalesce({c}, '{SURROGATE_KEY_NULL_MARKER}')" for c in ("first_name", "last_name"))
    return f"select id as customer_id, first_name, last_name, md5(concat_ws('-', {names})) as surr_col from {customers}"


def stg_orders(orders: str) -> str:
    return f"select id as order_id, user_id as customer_id, order_date, state from {orders}"


def stg_payments(payments: str) -> str:
    return f"""select id as payment_id, order_id, payment_method, state, created as created_at,
  cast(amount as decimal(38,0)) / cast(100 as decimal(3,0)) as amount,
  cast(case when payment_method = 'coupon' then 0.05 else 0.00 end as decimal(10,2)) as discount_percent
from {payments}"""


def dim_customers(stg_customers: str, stg_orders: str) -> str:
    return f"""select c.customer_id, c.first_name, c.last_name, o.first_order_date, o.most_recent_order_date,
  coalesce(o.number_of_orders, 0) as number_of_orders
from {stg_customers} c left join (
  select customer_id, min(order_date) as first_order_date, max(order_date) as most_recent_order_date, count(order_id) as number_of_orders
  from {stg_orders} group by customer_id) o on c.customer_id = o.customer_id"""
