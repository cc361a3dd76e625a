"""Episodes of care on claims made up for the test."""

import datetime as dt
from decimal import Decimal

from martforge.operators.episodes import patient_care_episodes


def test_episodes_end_after_the_gap(spark):
    at = lambda days, seconds=0: dt.datetime(2024, 1, 1) + dt.timedelta(days=days, seconds=seconds)
    rows = [
        (1, 7, 1, Decimal("5.00"), at(0)),
        # Sent again much later with another amount: its date stays.
        (1, 7, 1, Decimal("6.50"), at(400)),
        (2, 7, 2, None, at(30)),
        (3, 7, 1, Decimal("-1.00"), at(59)),
        (4, 7, None, Decimal("2.00"), at(89, 1)),
        (5, 8, 3, None, at(10)),
        (6, None, 3, Decimal("9.00"), at(10)),
    ]
    claims = spark.createDataFrame(rows, "claim_id long, patient_id long, provider_id long, claim_amount decimal(12,2), loaded_at timestamp_ntz")
    found = {tuple(r) for r in patient_care_episodes(claims).collect()}
    assert found == {
        (7, 1, at(0), at(59), 3, 2, Decimal("5.50")),
        (7, 2, at(89, 1), at(89, 1), 1, 0, Decimal("2.00")),
        (8, 1, at(10), at(10), 1, 1, Decimal("0.00")),
    }
    assert patient_care_episodes(claims.limit(0)).count() == 0
