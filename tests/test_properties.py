"""Randomised checks on small tables with NULLs and repeated keys, against
plain-Python versions of the same rules."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martforge.operators import current, households, marts, staging

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ids = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
states = st.sampled_from(["placed", "returned", "Completed", None])
orders_rows = st.lists(
    st.tuples(ids, ids, st.one_of(st.none(), st.dates(dt.date(2024, 1, 1), dt.date(2024, 1, 9))), states),
    max_size=12,
)
payment_rows = st.lists(
    st.tuples(st.integers(1, 50), ids, st.sampled_from(["coupon", "gift_card", None]), st.one_of(st.none(), st.integers(-500, 500))),
    max_size=12,
)


def left_join_fact(orders, payments):
    out = Counter()
    for oid, cid, day, state in orders:
        matches = [p for p in payments if oid is not None and p[1] == oid]
        if not matches:
            out[(oid, cid, day, state, None, None, None)] += 1
        for pid, _, method, cents in matches:
            amount = None if cents is None else Decimal(cents) / 100
            out[(oid, cid, day, state, pid, method, amount)] += 1
    return out


@SETTINGS
@given(orders=orders_rows, payments=payment_rows)
def test_fact_equals_a_plain_left_join(spark, orders, payments):
    o = spark.createDataFrame(orders, "id bigint, user_id bigint, order_date date, state string")
    p = spark.createDataFrame(
        [(pid, oid, m, "completed", c, None) for pid, oid, m, c in payments],
        "id bigint, order_id bigint, payment_method string, state string, amount bigint, created date",
    )
    fct = marts.fct_orders(staging.stg_orders(o), staging.stg_payments(p))
    got = Counter(
        (r.order_id, r.customer_id, r.order_date, r.state, r.payment_id, r.payment_method, r.amount) for r in fct.collect()
    )
    assert got == left_join_fact(orders, payments)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 4), st.integers(0, 5), st.sampled_from(["a", "b", None])), max_size=15))
def test_latest_versions_keeps_the_last_load(spark, rows):
    # Rows sharing key and load time are made identical, as the sources promise.
    canon = {}
    for key, t, v in rows:
        canon.setdefault((key, t), v)
    data = [(k, dt.datetime(2024, 1, 1, t), canon[(k, t)]) for k, t, _ in rows]
    df = spark.createDataFrame(data, "id bigint, loaded timestamp_ntz, v string")
    got = {(r.id, r.loaded, r.v) for r in current.latest_versions(df, "id", "loaded").collect()}
    best = {}
    for k, t, v in data:
        if k not in best or t > best[k][0]:
            best[k] = (t, v)
    assert got == {(k, t, v) for k, (t, v) in best.items()}
    assert len(got) == len({k for k, _, _ in data})


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 12), st.sampled_from(["1 main st", "2 oak dr", "9 elm ln", None]),
                               st.sampled_from(["00001", "00002", None])), max_size=20))
def test_households_are_connected_components(spark, rows):
    data = [(i, c, a, p) for i, (c, a, p) in enumerate(rows)]
    df = spark.createDataFrame(data, "address_id bigint, customer_id bigint, address string, postal_code string")
    got = {r.customer_id: (r.household_id, r.household_size) for r in households.household_groups(df).collect()}
    parent = {c: c for _, c, _, _ in data}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for _, c, a, p in data:
        if a is not None and p is not None:
            by_key[(a, p)].append(c)
    for members in by_key.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    want = {m: (min(g), len(g)) for g in groups.values() for m in g}
    assert got == want
