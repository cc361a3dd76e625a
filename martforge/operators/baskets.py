"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(revenue: DataFrame, min_buyers: int = 2) -> DataFrame:
    """Pairs of products that at least ``min_buyers`` customers both bought, with the
    buyers of both and of each, and the ``lift``: how many times more common the pair
    is than if customers chose products independently.

    Repeated purchases count once; rows without a customer or product are left out.
    A pair with enough buyers has one outside of the ``min_buyers`` - 1 customers who
    bought the most products.  So those, such as a guest account that has bought
    everything, are never spread out into pairs, but only looked up for the pairs of others.
    """
    bought = revenue.where(F.col("user_id").isNotNull() & F.col("sku").isNotNull()).select("user_id", "sku").distinct()
    sizes = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("products"))
    broadest = sizes.orderBy(F.desc("products"), "user_id").limit(max(min_buyers - 1, 0)).select("user_id")
    broad, others = bought.join(broadest, "user_id", "left_semi"), bought.join(broadest, "user_id", "left_anti")

    first, second = F.col("sku").alias("sku_a"), F.col("sku").alias("sku_b")
    pairs = (
        others.select("user_id", first)
        .join(others.select("user_id", second), "user_id")
        .where("sku_a < sku_b")
        .groupBy("sku_a", "sku_b")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )
    # At most ``min_buyers`` - 1 customers a product.
    holders = broad.groupBy("sku").agg(F.collect_set("user_id").alias("holders"))
    buyers = bought.groupBy("sku").agg(F.count(F.lit(1)).alias("buyers")).join(holders, "sku", "left")
    side = lambda name: buyers.select(F.col("sku").alias(f"sku_{name}"), F.col("buyers").alias(f"buyers_{name}"), F.col("holders").alias(f"holders_{name}"))
    both = F.coalesce(F.size(F.array_intersect("holders_a", "holders_b")), F.lit(0))
    common = pairs.join(side("a"), "sku_a").join(side("b"), "sku_b").withColumn(
        "common_buyers", F.col("buyers") + F.when(F.col("holders_a").isNotNull() & F.col("holders_b").isNotNull(), both).otherwise(0)
    )
    everyone = sizes.agg(F.count(F.lit(1)).alias("all_buyers")).first()[0]
    lift = F.col("common_buyers") * F.lit(float(everyone)) / (F.col("buyers_a") * F.col("buyers_b"))
    return common.where(F.col("common_buyers") >= min_buyers).select("sku_a", "sku_b", "common_buyers", "buyers_a", "buyers_b", lift.alias("lift"))


# DuckDB statement over the raw tables stating what the pairs are, with the pairs of every customer.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
with b as (select distinct user_id, sku from revenue where user_id is not null and sku is not null),
n as (select sku, count(*) as buyers from b group by 1),
p as (select x.sku as sku_a, y.sku as sku_b, count(*) as common_buyers
      from b x join b y on x.user_id = y.user_id and x.sku < y.sku group by 1, 2 having count(*) >= 2)
select sku_a, sku_b, common_buyers, na.buyers as buyers_a, nb.buyers as buyers_b,
       common_buyers * cast((select count(distinct user_id) from b) as double) / (na.buyers * nb.buyers) as lift
from p join n na on sku_a = na.sku join n nb on sku_b = nb.sku
"""
