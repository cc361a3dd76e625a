"""Saving the steps of a job."""

import time

import pytest
from pyspark.sql import functions as F

from martforge import session


@pytest.mark.parametrize("save", [session.materialize, session.stored])
def test_a_saved_step_leaves_no_shuffle_files(spark, save):
    def shuffle_files():
        manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name for name in manager.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffle_files()
    setting = spark.conf.get(session.SHUFFLE_CLEANUP_CONF)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count()
    saved = save(counts)
    # Spark deletes them in the background.
    for _ in range(100):
        if shuffle_files() <= before:
            break
        time.sleep(0.1)
    assert shuffle_files() <= before
    assert {tuple(r) for r in saved.collect()} == {(digit, 100) for digit in range(10)}
    assert spark.conf.get(session.SHUFFLE_CLEANUP_CONF) == setting
