"""Helpers that compare results with SQL over the same tables."""

import os
from collections import Counter

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]

RAW_TABLES = (
    "shop_customers", "shop_orders", "payments", "revenue", "trigger_new_orders",
    "customer_addresses", "patients", "providers", "claims", "metadata_table", "payment_settlements", "patient_addresses",
)


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def norm(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def as_bag(rows):
    return Counter(norm(tuple(r)) for r in rows)
