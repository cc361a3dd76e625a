"""Revenue by the sales channel and campaign that the feed's events name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_PROPERTIES = "channel string, campaign string"


def campaign_revenue(revenue: DataFrame) -> DataFrame:
    """``events``, ``buyers`` and ``revenue`` for each channel, campaign and currency.

    Channel and campaign are members of the JSON text in ``properties``; texts that
    lack one or aren't JSON count under NULL.  An event that the feed repeats counts
    once.  Events are first added up for each buyer, so that a large campaign's
    buyers are counted in many tasks.
    """
    groups = ["channel", "campaign", "currency"]
    events = revenue.dropDuplicates(["event_id"]).select(F.from_json("properties", EVENT_PROPERTIES).alias("p"), "currency", "user_id", "value")
    per_buyer = events.groupBy(F.col("p.channel").alias("channel"), F.col("p.campaign").alias("campaign"), "currency", "user_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("value").alias("revenue")
    )
    return per_buyer.groupBy(*groups).agg(
        F.sum("events").alias("events"), F.count("user_id").alias("buyers"), F.sum("revenue").alias("revenue")
    )


# DuckDB statement over the raw table stating what the report returns.
CAMPAIGN_REVENUE_SQL = """
select json_extract_string(properties, '$.channel') as channel, json_extract_string(properties, '$.campaign') as campaign,
       currency, count(*) as events, count(distinct user_id) as buyers, sum(value) as revenue
from (select distinct * from revenue) group by 1, 2, 3
"""
