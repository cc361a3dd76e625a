"""Household grouping against a brute-force union-find, and approximate
summaries against exact answers within their stated error bounds."""

import math
import os
import re
from collections import defaultdict

import pytest

from martforge.jobs import analysis
from martforge.operators import households

from table_helpers import DATA_ROOT, duck


def brute_force_households(rows):
    """rows: (customer_id, form or None, postal or None)."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = defaultdict(list)
    for cid, form, postal in rows:
        parent.setdefault(cid, cid)
        if form is not None and postal is not None:
            by_key[(form, postal)].append(cid)
    for members in by_key.values():
        for m in members[1:]:
            union(members[0], m)
    groups = defaultdict(list)
    for cid in parent:
        groups[find(cid)].append(cid)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def strict_form(address):
    text = address.lower()
    for abbr, long in (("st", "street"), ("ave", "avenue"), ("dr", "drive"), ("ln", "lane")):
        text = re.sub(rf"(?<![A-Za-z0-9_]){abbr}(?![A-Za-z0-9_])", long, text)
        text = text.replace(f"{long}.", long)
    return re.sub(" +", " ", text).strip()


def test_households_small_chain(spark):
    rows = [
        (1, 1, "1 Main St", "00001"),
        (2, 2, "1 main street", "00001"),   # same form as customer 1
        (3, 2, "9 Oak Dr", "00002"),        # links 2 with 3 through a second address
        (4, 3, "9 oak drive.", "00002"),
        (5, 5, "9 Oak Dr", None),           # no postal code: its own household
        (6, 6, None, "00001"),
        (7, 7, "  1   Main  St ", "00001"), # spaces collapse to the shared form
        (8, 8, "1 Main St", "00009"),
    ]
    df = spark.createDataFrame(rows, "address_id bigint, customer_id bigint, address string, postal_code string")
    got = {r.customer_id: (r.household_id, r.household_size) for r in households.household_groups(df).collect()}
    assert got == {
        1: (1, 4), 2: (1, 4), 3: (1, 4), 7: (1, 4),
        5: (5, 1), 6: (6, 1), 8: (8, 1),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_households_match_brute_force(spark, folder):
    tables = os.path.join(DATA_ROOT, folder)
    if not os.path.isdir(tables):
        pytest.skip("no such folder")
    raw = duck(tables).execute("select customer_id, address, postal_code from customer_addresses").fetchall()
    expected = brute_force_households(
        [(c, strict_form(a) if a is not None else None, p if a is not None else None) for c, a, p in raw]
    )
    got = {r.customer_id: (r.household_id, r.household_size) for r in analysis.customer_household_groups_job(spark, tables).collect()}
    assert got == expected


def rank_bounds(values, q, slack=0.01):
    n = len(values)
    lo = min(max(math.floor((q - slack) * n), 1), n)
    hi = min(max(math.ceil((q + slack) * n), 1), n)
    return values[lo - 1], values[hi - 1]


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.order_date: r.customers for r in analysis.approx_daily_distinct_customers_job(spark, sf001).collect()}
    exact = dict(
        duck(sf001)
        .execute("select order_date, count(distinct user_id) from shop_orders where order_date is not null group by 1")
        .fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= round(0.05 * n), (day, got[day], n)


def test_approx_payment_percentiles_within_rank_error(spark, sf001):
    got = {r.payment_method: r for r in analysis.approx_payment_amount_percentiles_job(spark, sf001).collect()}
    groups = defaultdict(list)
    for method, amount in duck(sf001).execute(
        "select payment_method, cast(amount * 0.01 as decimal(38,6)) from payments where amount is not null"
    ).fetchall():
        groups[method].append(amount)
    assert set(got) == set(groups)
    for method, values in groups.items():
        values.sort()
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo, hi = rank_bounds(values, q)
            assert lo <= getattr(got[method], col) <= hi


def test_approx_provider_median_and_specialty_quantiles(spark, sf001):
    con = duck(sf001)
    med = {r.provider_name: r for r in analysis.approx_provider_median_claim_job(spark, sf001).collect()}
    by_name = defaultdict(list)
    by_spec = defaultdict(list)
    for name, spec, amount in con.execute(
        "select p.provider_name, p.specialty, c.claim_amount from claims c join providers p using (provider_id) "
        "where c.claim_amount is not null"
    ).fetchall():
        if name is not None:
            by_name[name].append(amount)
        by_spec[spec].append(amount)
    assert set(med) == set(by_name)
    for name, values in by_name.items():
        values.sort()
        n = len(values)
        lo = values[min(max(math.floor(0.49 * n), 1), n) - 1]
        hi = values[min(max(math.ceil(0.51 * n), 1), n) - 1]
        assert lo <= med[name].median_claim <= hi
        assert med[name].claim_count == n
    spec = {r.specialty: r for r in analysis.approx_specialty_claim_quantiles_job(spark, sf001).collect()}
    assert set(spec) == set(by_spec)
    for s, values in by_spec.items():
        values.sort()
        for col, q in (("p50", 0.5), ("p95", 0.95)):
            lo, hi = rank_bounds(values, q)
            assert lo <= getattr(spec[s], col) <= hi


def test_top_skus(spark, sf001):
    got = [(r.sku, r.events) for r in analysis.approx_top_skus_job(spark, sf001).collect()]
    counts = dict(
        duck(sf001)
        .execute("select sku, count(distinct event_id) from revenue where sku is not null group by 1")
        .fetchall()
    )
    k = min(20, len(counts))
    assert len(got) == k
    kth = sorted(counts.values(), reverse=True)[k - 1]
    for sku, events in got:
        assert abs(events - counts[sku]) <= 0.01 * counts[sku]
        assert counts[sku] >= 0.99 * kth
    returned = {s for s, _ in got}
    assert all(s in returned for s, c in counts.items() if c > 1.01 * kth)
