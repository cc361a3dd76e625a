"""Customer scores and product pairs on small rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from martforge.operators import baskets, segments


def test_scores_follow_the_share_of_smaller_values(spark):
    day = dt.date(2024, 1, 1)
    # Customer i last ordered on day i; all but two ordered once; half never paid.
    orders = [(i, day + dt.timedelta(days=i), Decimal(max(0, i - 5))) for i in range(1, 12)] + [(3, day, Decimal(100)), (4, day, Decimal(0)), (4, day, Decimal(0))]
    orders += [(None, day, Decimal(9)), (5, None, Decimal(999))]
    schema = "customer_id long, order_date date, collected_amount decimal(38,6)"
    totals = spark.createDataFrame(orders, schema)
    rows = segments.customer_rfm_scores(totals).collect()
    for measure, score in (("last_order_date", "recency_score"), ("orders", "frequency_score"), ("collected_amount", "monetary_score")):
        for r in rows:
            smaller = sum(other[measure] < r[measure] for other in rows)
            assert r[score] == 1 + 5 * smaller // len(rows)
    assert len(rows) == 11
    assert segments.customer_rfm_scores(totals.limit(0)).count() == 0


def test_an_account_that_bought_everything_counts_once(spark):
    bought = [(1, f"s{i}") for i in range(40)] * 2 + [(2, "s1"), (2, "s2"), (3, "s1"), (3, "s2"), (3, "s3"), (4, "z"), (None, "s1"), (4, None)]
    revenue = spark.createDataFrame(bought, "user_id long, sku string")
    found = {tuple(r) for r in baskets.products_bought_together(revenue).collect()}
    assert found == {("s1", "s2", 3, 3, 3, 12 / 9), ("s1", "s3", 2, 3, 2, 8 / 6), ("s2", "s3", 2, 3, 2, 8 / 6)}
    for least, pairs in ((1, 40 * 39 // 2), (3, 1), (4, 0)):
        assert baskets.products_bought_together(revenue, least).count() == pairs
    assert baskets.products_bought_together(revenue.limit(0)).count() == 0
