"""What the payment processor paid out, beside what customers paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions import cents_to_dollars


def _dollars(cents: Column | str) -> Column:
    return F.coalesce(cents_to_dollars(cents), F.lit(0)).cast("decimal(38,6)")


def _cents(column: str) -> Column:
    return F.sum(F.col(column).cast("decimal(38,0)"))


def settlement_reconciliation(latest_payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Payments whose settlements don't add up: ``payment_id, problem, state,
    due_amount, settled_amount``.

    A completed payment is due in full, any other not at all.  ``not_settled``: due
    but without a settlement; ``wrong_amount``: settled with another sum than due;
    ``unknown_payment``: settlements of an id that no payment has.  Settlements
    without an id form one unknown payment.  They are summed before the join, so it
    meets one row for each payment on both sides.
    """
    due = F.when(F.col("state") == "completed", F.col("amount"))
    payments = latest_payments.select(F.col("id").alias("payment_id"), "state", _dollars(due).alias("due_amount"), F.lit(True).alias("known"))
    settled = settlements.groupBy("payment_id").agg(_cents("settled_amount").alias("cents"), F.lit(True).alias("settled"))
    both = payments.join(settled, "payment_id", "full")
    due_amount, settled_amount = F.coalesce("due_amount", F.lit(0)).cast("decimal(38,6)"), _dollars("cents")
    problem = (
        F.when(F.col("known").isNull(), "unknown_payment")
        .when(F.col("settled").isNull(), F.when(due_amount != 0, "not_settled"))
        .when(due_amount != settled_amount, "wrong_amount")
    )
    return both.select(
        "payment_id", problem.alias("problem"), "state", due_amount.alias("due_amount"), settled_amount.alias("settled_amount")
    ).where(F.col("problem").isNotNull())


def daily_settlement_balance(latest_payments: DataFrame, settlements: DataFrame, spine: DataFrame) -> DataFrame:
    """For every day of ``spine``: the dollars of completed payments created on it,
    those settled on it, and what the processor still owed at its end.

    Take-backs lower what was settled.  Rows without a date or outside the calendar
    are left out.
    """
    created = latest_payments.where(F.col("state") == "completed").groupBy(F.col("created").alias("date_day"))
    settled = settlements.groupBy(F.to_date("settled_at").alias("date_day"))
    days = spine.join(created.agg(_cents("amount").alias("created_cents")), "date_day", "left")
    days = days.join(settled.agg(_cents("settled_amount").alias("settled_cents")), "date_day", "left")
    # One row for each day of the calendar, whatever the number of payments.
    so_far = Window.orderBy("date_day").rowsBetween(Window.unboundedPreceding, 0)
    owed = F.sum(F.coalesce("created_cents", F.lit(0)) - F.coalesce("settled_cents", F.lit(0))).over(so_far)
    return days.select(
        "date_day",
        _dollars("created_cents").alias("created_amount"),
        _dollars("settled_cents").alias("settled_amount"),
        _dollars(owed).alias("outstanding_amount"),
    )


# DuckDB statements over the raw tables stating what the reports return.
SETTLEMENT_RECONCILIATION_SQL = """
with p as (select * from (select *, row_number() over (partition by id order by _batched_at desc) rn from payments) where rn = 1),
s as (select payment_id, sum(settled_amount) as cents from payment_settlements group by 1),
j as (select coalesce(p.id, s.payment_id) as payment_id, p.state,
             case when p.state = 'completed' then coalesce(p.amount, 0) else 0 end as due, coalesce(s.cents, 0) as settled,
             p.id is null as is_unknown,
             exists (select 1 from payment_settlements x where x.payment_id = p.id) as has_rows
      from p full join s on p.id = s.payment_id)
select payment_id, case when is_unknown then 'unknown_payment' when has_rows then 'wrong_amount' else 'not_settled' end as problem,
       state, cast(due * 0.01 as decimal(38,6)) as due_amount, cast(settled * 0.01 as decimal(38,6)) as settled_amount
from j where is_unknown or due <> settled
"""

DAILY_SETTLEMENT_BALANCE_SQL = """
with p as (select * from (select *, row_number() over (partition by id order by _batched_at desc) rn from payments) where rn = 1),
d as (select cast(d as date) as date_day from range(date '2000-01-01', date '2027-01-01', interval 1 day) r(d)),
m as (select created as date_day, amount as created_cents, 0 as settled_cents from p where state = 'completed' and amount is not null
      union all select cast(settled_at as date), 0, settled_amount from payment_settlements where settled_amount is not null),
s as (select date_day, coalesce(sum(created_cents), 0) as c, coalesce(sum(settled_cents), 0) as s from d left join m using (date_day) group by 1)
select date_day, cast(c * 0.01 as decimal(38,6)) as created_amount, cast(s * 0.01 as decimal(38,6)) as settled_amount,
       cast(sum(c - s) over (order by date_day) * 0.01 as decimal(38,6)) as outstanding_amount
from s
"""
