"""How applicants move through the stages of a vacancy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import col
from ledgerline.sources.tables import read_table

STAGES = ("New", "Screening", "Interview", "Offer", "Hired")


def stage_conversion(log: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Per vacancy and stage how many applicants reached it and how many of them reached the next one later.

    Each applicant's first and last time in every stage are enough to tell, and Spark combines
    them before the shuffle by vacancy and applicant; a vacancy with very many applicants spreads over
    all tasks. Equal times don't count as later, and a skipped stage isn't reached."""
    moves = log.where((col("type") == "STATUS") & col("vacancy_id").isNotNull() & col("changed_at").isNotNull())
    moves = moves.where(col("status").isin(*stages))
    at = [F.when(col("status") == s, col("changed_at")) for s in stages]
    times = [F.min(t).alias(f"first_{k}") for k, t in enumerate(at)] + [F.max(t).alias(f"last_{k}") for k, t in enumerate(at)]
    people = moves.groupBy("vacancy_id", "applicant_id").agg(*times)
    steps = F.array(
        *[
            F.struct(
                F.lit(stage).alias("status"),
                F.lit(following).alias("next_status"),
                col(f"first_{k}").isNotNull().alias("reached"),
                F.coalesce(col(f"last_{k + 1}") > col(f"first_{k}"), F.lit(False)).alias("advanced"),
            )
            for k, (stage, following) in enumerate(zip(stages, stages[1:]))
        ]
    )
    steps = people.select("vacancy_id", F.inline(steps)).where("reached")
    counted = steps.groupBy("vacancy_id", "status", "next_status")
    counted = counted.agg(F.count(F.lit(1)).alias("reached"), F.count_if("advanced").alias("advanced"))
    return counted.withColumn("conversion", col("advanced") / col("reached"))


def run_hr_stage_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of applicants who go on to the next stage, per vacancy."""
    return stage_conversion(read_table(spark, data_dir, "hr_status_log"))


HR_STAGE_CONVERSION_SQL = """
WITH stages AS (SELECT unnest(['New', 'Screening', 'Interview', 'Offer']) AS status, unnest(['Screening', 'Interview', 'Offer', 'Hired']) AS next_status),
moves AS (SELECT * FROM hr_status_log WHERE type = 'STATUS' AND vacancy_id IS NOT NULL AND changed_at IS NOT NULL),
reached AS (
  SELECT vacancy_id, applicant_id, status, next_status, min(changed_at) AS since FROM moves JOIN stages USING (status) GROUP BY ALL
),
judged AS (
  SELECT *, EXISTS (SELECT 1 FROM moves m WHERE m.vacancy_id = r.vacancy_id AND m.applicant_id = r.applicant_id
                    AND m.status = r.next_status AND m.changed_at > r.since) AS advanced
  FROM reached r
)
SELECT vacancy_id, status, next_status, count(*) AS reached, count(*) FILTER (advanced) AS advanced,
       count(*) FILTER (advanced) / count(*) AS conversion
FROM judged GROUP BY ALL"""
