"""Claims of a patient grouped into episodes of care."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def patient_care_episodes(claims: DataFrame, gap_days: int = 30) -> DataFrame:
    """One row per patient and episode, numbered by date: when it began and ended, its
    claims, distinct providers and total amount.

    Of each claim the version loaded last counts, dated by its first delivery.  A claim
    continues the patient's episode when it follows the claim before it by at most
    ``gap_days``.  Claims without a patient are left out, missing amounts count as 0.

    Claims of one patient in the same ``gap_days`` of the calendar always belong
    together, so they are summed first; what is left to put in order for a patient
    grows with the length of the calendar, not with the number of claims.
    """
    current = (
        claims.groupBy("claim_id")
        .agg(F.min("loaded_at").alias("dated"), F.max_by(F.struct("patient_id", "provider_id", "claim_amount"), "loaded_at").alias("last"))
        .select("dated", "last.*")
        .where(F.col("patient_id").isNotNull())
    )
    span = F.floor(F.datediff(F.col("dated").cast("date"), F.lit("1970-01-01").cast("date")) / gap_days)
    visits = current.groupBy("patient_id", span.alias("span"), "provider_id").agg(
        F.min("dated").alias("started_at"),
        F.max("dated").alias("ended_at"),
        F.count(F.lit(1)).alias("claims"),
        F.sum(F.col("claim_amount").cast("decimal(38,2)")).alias("amount"),
    )
    spans = visits.groupBy("patient_id", "span").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"))
    of_patient = Window.partitionBy("patient_id").orderBy("span")
    follows = F.col("started_at") <= F.lag("ended_at").over(of_patient) + F.make_dt_interval(F.lit(gap_days))
    numbered = (
        spans.withColumn("starts", F.when(follows, 0).otherwise(1))
        .withColumn("episode", F.sum("starts").over(of_patient).cast("int"))
        .select("patient_id", "span", "episode")
    )
    return (
        visits.join(numbered, ["patient_id", "span"])
        .groupBy("patient_id", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("claims").alias("claims"),
            F.count_distinct("provider_id").alias("providers"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("total_claim_amount"),
        )
    )


# DuckDB statement over the raw table stating what the episodes are, by ordering all claims of a patient.
PATIENT_CARE_EPISODES_SQL = """
with v as (select *, min(loaded_at) over (partition by claim_id) as dated,
                  row_number() over (partition by claim_id order by loaded_at desc) as rn from claims),
c as (select * from v where rn = 1 and patient_id is not null),
s as (select *, case when dated <= lag(dated) over (partition by patient_id order by dated) + interval 30 day then 0 else 1 end as starts from c),
e as (select *, sum(starts) over (partition by patient_id order by dated) as episode from s)
select patient_id, cast(episode as integer) as episode, min(dated) as started_at, max(dated) as ended_at, count(*) as claims,
       count(distinct provider_id) as providers, cast(coalesce(sum(claim_amount), 0) as decimal(38,2)) as total_claim_amount
from e group by 1, 2
"""
