"""Each query compared with a DuckDB statement of what it returns, on the
sf0.01 tables and on the small table copy with NULLs and repeated keys."""

import os

import pytest
from martforge.jobs import current as current_jobs
from martforge.operators import  reporting

from table_helpers import DATA_ROOT, as_bag, duck

FOLDERS = [d for d in ("sf0.01", "odd") if os.path.isdir(os.path.join(DATA_ROOT, d))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_current_addresses(spark, folder):
    tables = os.path.join(DATA_ROOT, folder)
    got = as_bag(r[:6] for r in current_jobs.current_addresses_job(spark, tables).collect())
    want = as_bag(duck(tables).execute(reporting.CURRENT_ADDRESSES_SQL).fetchall())
    assert got == want
