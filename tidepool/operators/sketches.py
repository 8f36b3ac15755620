"""Sets of members as small summaries that can be stored, merged and compared.

A theta sketch keeps the smallest hash values of a set. It is exact as long as it can keep all of them, and sketches
of days merge into the sketch of any period without reading the rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches keep 2^18 hash values, at most 4 MB: sizes are exact up to about 250,000 members, and beyond that
#: their standard error is 0.2% of both sets together.
LOG_SIZE = 18


def daily_members(df: DataFrame, day: str, member: str, log_size: int = LOG_SIZE) -> DataFrame:
    """One row per ``day`` with the sketch ``members`` of its distinct values of ``member``; missing ones don't count."""
    return df.where(F.col(member).isNotNull() & F.col(day).isNotNull()).groupBy(F.col(day).alias("day")).agg(
        F.theta_sketch_agg(member, log_size).alias("members"))


def period_members(daily: DataFrame, periods: DataFrame, log_size: int = LOG_SIZE) -> DataFrame:
    """The merged sketch of each row ``period, first_day, last_day`` of ``periods``; they may overlap.

    Periods without members are left out.
    """
    days = periods.select("period", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    return days.join(daily, "day").groupBy("period").agg(F.theta_union_agg("members", log_size).alias("members"))


def compare_periods(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each row ``a, b`` of ``pairs``, how many members both periods share, and how many only one has."""
    a = members.select(F.col("period").alias("a"), F.col("members").alias("in_a"))
    b = members.select(F.col("period").alias("b"), F.col("members").alias("in_b"))
    sizes = {"shared": F.theta_intersection("in_a", "in_b"), "only_a": F.theta_difference("in_a", "in_b"),
             "only_b": F.theta_difference("in_b", "in_a")}
    return pairs.join(a, "a").join(b, "b").select(
        "a", "b", *[F.theta_sketch_estimate(sketch).cast("double").alias(name) for name, sketch in sizes.items()])
