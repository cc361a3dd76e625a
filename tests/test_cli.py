"""Job parameters given as text."""

import pytest

from martforge.cli import available_jobs, parameters


def test_settings_take_the_type_of_the_default():
    jobs = available_jobs()
    assert parameters(jobs["rolling_customer_activity"], ["days=7"]) == {"days": 7}
    assert parameters(jobs["scheduled_shop_runs"], ["schema=shop", "moments=2024-01-01,2024-02-01"]) == {
        "schema": "shop", "moments": ("2024-01-01", "2024-02-01")
    }
    assert parameters(jobs["order_analytics"], []) == {}
    with pytest.raises(ValueError, match="no parameter 'x'"):
        parameters(jobs["order_analytics"], ["x=1"])
