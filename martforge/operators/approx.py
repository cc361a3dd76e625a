"""Approximate summaries for dashboards: distinct counts, quantiles and top
sellers.

Sketches merge map-side, so a group holding a large share of all rows costs
no more than any other: HyperLogLog for distinct counts and Spark's
percentile summary for quantiles.  The top-seller list counts exactly, since
one partially aggregated grouping per item is already cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# Size of the distinct-count sketch: 2**16 registers, about 0.4 % relative
# standard error once a group outgrows the sketch's exact coupon modes.
DISTINCT_LG_K = 16
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(
    df: DataFrame, group: str, value: str, lg_k: int = DISTINCT_LG_K, out: str = "distinct"
) -> DataFrame:
    """Estimated distinct non-NULL ``value`` per non-NULL ``group``.

    The HyperLogLog sketch keeps exact coupon lists while a group is small,
    so small groups come out exact; a group of only NULL values gives 0.
    """
    sketch = F.hll_sketch_agg(value, lg_k)
    return (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast(LongType()).alias(out))
    )


def approx_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: dict[str, float],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per ``group`` (NULL its own group), values of the group near the given
    quantiles of non-NULL ``value``; output columns are named by the keys of
    ``quantiles`` and keep ``value``'s type."""
    names = list(quantiles)
    summary = (
        df.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.percentile_approx(value, [quantiles[n] for n in names], accuracy).alias("_q"))
    )
    return summary.select(group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_items(df: DataFrame, item: str, event: str, k: int = 20, out: str = "events") -> DataFrame:
    """The ``k`` items with the most distinct ``event`` ids (ties broken by
    item), with their counts.  Items are grouped in two partially aggregated
    steps, then only the top ``k`` of each partition is merged."""
    per_event = df.where(F.col(item).isNotNull()).select(item, event).distinct()
    counts = per_event.groupBy(item).agg(F.count(F.lit(1)).alias(out))
    return counts.orderBy(F.col(out).desc(), F.col(item).asc()).limit(k)
