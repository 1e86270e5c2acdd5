"""Building blocks of the workforce interval mart.

Facts arrive per UTC date and half-hour interval.  The time-zone bridge maps
each (date_id, interval_id) to a local date and local interval name; queues
map many-to-many onto skills.  Every fact is reduced to the mart grain before
any fact-to-fact join, so facts never fan out against each other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.functions.arith import safe_ratio, sum_when_all
from switchyard.functions.timefn import as_date, trailing_window

DEFAULT_ZONE = "Russian Standard Time"
DEFAULT_AS_OF = dt.date(2026, 3, 16)
# Skills whose intervals the mart reports, in the order the mart lists them.
DEFAULT_SKILLS = (10, 3, 187, 198, 191, 189, 25)
WINDOW_DAYS = 2  # as_of - 2 .. as_of inclusive

TARGET_IDS = ("mrf_target_id", "sip_group_id", "skill_target_id")


def zone_bridge(bridge: DataFrame, zone: str) -> DataFrame:
    """Bridge rows of one zone: (date_id, interval_id) to local date and interval."""
    return (bridge.where(F.col("time_zone_code") == zone)
            .select("date_id", "interval_id", "local_date", "local_interval_name"))


def local_window(bridge_zone: DataFrame, as_of, days: int = WINDOW_DAYS) -> DataFrame:
    return bridge_zone.where(trailing_window(F.col("local_date"), as_of, days))


def window_dates(as_of, days: int = WINDOW_DAYS) -> tuple:
    """First and last local date of the window ending at ``as_of``."""
    end = as_date(as_of)
    return end - dt.timedelta(days=days), end


def utc_date_bounds(bridge_zone: DataFrame):
    """Smallest and largest UTC ``date_id`` that maps into ``bridge_zone``.

    Two scalars computed on the (small) bridge; the fact scans then carry a
    ``date_id`` range that Parquet row-group statistics and partition pruning
    can use, so a three-day mart never reads the whole fact history.
    """
    row = bridge_zone.agg(F.min("date_id").alias("lo"), F.max("date_id").alias("hi")).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def prune_to(fact: DataFrame, bounds) -> DataFrame:
    lo, hi = bounds
    if lo is None:
        return fact.where(F.lit(False))
    return fact.where(F.col("date_id").between(lo, hi))


def localize(fact: DataFrame, bridge_zone: DataFrame) -> DataFrame:
    """Inner star join onto the zone bridge; unbridged fact rows drop."""
    return fact.join(bridge_zone, ["date_id", "interval_id"], "inner")


def queue_links(queue_skills: DataFrame, skills: Sequence[int] | None = None) -> DataFrame:
    """Queue-to-skill links.  A queue serving two skills counts for both."""
    links = queue_skills.where(F.col("queue_id").isNotNull())
    if skills is not None:
        links = links.where(F.col("skill_id").isin(list(skills)))
    return links.select("queue_id", "skill_id", "skill_name")


def skill_names(queue_skills: DataFrame, skills: Sequence[int] | None = None) -> DataFrame:
    names = queue_skills
    if skills is not None:
        names = names.where(F.col("skill_id").isin(list(skills)))
    return names.select("skill_id", "skill_name").distinct()


def skill_targets(queue_skills: DataFrame, skills: Sequence[int] | None = None) -> DataFrame:
    """Target ids of mapped skills (the three ids set)."""
    mapped = queue_skills
    if skills is not None:
        mapped = mapped.where(F.col("skill_id").isin(list(skills)))
    for c in TARGET_IDS:
        mapped = mapped.where(F.col(c).isNotNull())
    return mapped.select("skill_id", "skill_name", *TARGET_IDS).distinct()


def offered_expr() -> Column:
    """Offered calls of a fact row: offered plus overflow, only when both are set."""
    return sum_when_all(F.col("offered_calls"), F.col("overflow_in_calls"))


def queue_measures() -> list[Column]:
    return [
        F.sum(offered_expr()).alias("offered"),
        F.sum("abandoned_calls").alias("abandoned"),
        F.sum("answered_calls").alias("answered"),
        F.sum("answered_calls_within_sl").alias("answered_within_sl"),
        F.sum("talk_time_s").alias("talk_time_s"),
        F.sum("after_call_work_s").alias("after_call_work_s"),
    ]


def queue_kpis_from(localized: DataFrame, links: DataFrame) -> DataFrame:
    """Queue KPIs per local date, interval and skill from localized queue facts."""
    grouped = (localized.join(links, "queue_id", "inner")
               .groupBy(F.col("local_date").alias("date"),
                        F.col("local_interval_name").alias("interval"),
                        "skill_id", "skill_name")
               .agg(*queue_measures()))
    return grouped.select(
        "date", "interval", "skill_id", "skill_name",
        F.col("offered").cast("bigint").alias("offered"),
        F.col("abandoned").cast("bigint").alias("abandoned"),
        F.col("answered").cast("bigint").alias("answered"),
        F.col("answered_within_sl").cast("bigint").alias("answered_within_sl"),
        safe_ratio(F.col("answered_within_sl"), F.col("offered")).alias("service_level"),
        F.coalesce(F.col("talk_time_s"), F.lit(0)).cast("bigint").alias("talk_time_s"),
        F.coalesce(F.col("after_call_work_s"), F.lit(0)).cast("bigint").alias("after_call_work_s"),
    )


def skill_fact_by_name(localized: DataFrame, names: DataFrame, scenario) -> DataFrame:
    """Skill facts of one scenario (or a list of scenarios) with their skill
    name, keyed at the mart grain."""
    scenarios = list(scenario) if isinstance(scenario, (list, tuple)) else [scenario]
    return (localized.where(F.col("scenario_id").isin(scenarios))
            .join(names, "skill_id", "inner")
            .withColumnRenamed("local_date", "date")
            .withColumnRenamed("local_interval_name", "interval"))


def forecast_workload_from(facts: DataFrame) -> DataFrame:
    sums = facts.groupBy("date", "interval", "skill_name").agg(
        F.sum("forecasted_calls").alias("forecasted_calls"),
        F.sum("forecasted_talk_time_s").alias("talk_s"),
        F.sum("forecasted_after_call_work_s").alias("acw_s"))
    return sums.select(
        "date", "interval", "skill_name", "forecasted_calls",
        safe_ratio(F.col("talk_s"), F.col("forecasted_calls")).alias("talk_per_call_s"),
        safe_ratio(F.col("acw_s"), F.col("forecasted_calls")).alias("after_call_per_call_s"))


def planned_staffing_from(facts: DataFrame, interval_minutes: float = 30.0) -> DataFrame:
    return facts.groupBy("date", "interval", "skill_name").agg(
        (F.sum("forecasted_resources_m") / interval_minutes).alias("forecast"),
        (F.sum("forecasted_resources_incl_shrinkage_m") / interval_minutes)
        .alias("forecast_incl_shrinkage"),
        (F.sum("scheduled_resources_m") / interval_minutes).alias("scheduled"))


def actual_staffing_from(facts: DataFrame, minutes_per_hour: float = 60.0,
                         slots_per_hour: float = 4.0) -> DataFrame:
    return facts.groupBy("date", "interval", "skill_name").agg(
        (F.sum("scheduled_resources_m") / minutes_per_hour * slots_per_hour)
        .alias("scheduled_resources"))


def staffing_from(facts: DataFrame, planned_scenario: int = 3, actual_scenario: int = 2,
                  interval_minutes: float = 30.0, minutes_per_hour: float = 60.0,
                  slots_per_hour: float = 4.0) -> DataFrame:
    """Planned (one scenario) and actual (another) staffing in one pass over
    the schedule: conditional sums per cell, NULL where the scenario has no row."""
    def of(scenario, col):
        return F.sum(F.when(F.col("scenario_id") == scenario, F.col(col)))
    return facts.groupBy("date", "interval", "skill_name").agg(
        (of(planned_scenario, "forecasted_resources_m") / interval_minutes).alias("forecast"),
        (of(planned_scenario, "forecasted_resources_incl_shrinkage_m") / interval_minutes)
        .alias("forecast_incl_shrinkage"),
        (of(planned_scenario, "scheduled_resources_m") / interval_minutes).alias("scheduled"),
        (of(actual_scenario, "scheduled_resources_m") / minutes_per_hour * slots_per_hour)
        .alias("scheduled_resources"))


def calendar_spine_from(bridge: DataFrame, queue_skills: DataFrame, as_of,
                        skills: Sequence[int], days: int = WINDOW_DAYS) -> DataFrame:
    """Window date x interval name x listed skill name.

    The three distinct sets are bounded by the window length, the intervals
    of a day and the listed skills; one aggregate gathers them and three
    ``explode`` calls form the grid, so no join of unrelated tables is planned.
    """
    in_window = trailing_window(F.col("date_date"), as_of, days)
    parts = (bridge.select(F.when(in_window, F.col("date_date")).alias("d"),
                           F.col("interval_name").alias("i"),
                           F.lit(None).cast("string").alias("s"))
             .unionByName(queue_skills.where(F.col("skill_id").isin(list(skills)))
                          .select(F.lit(None).cast("date").alias("d"),
                                  F.lit(None).cast("string").alias("i"),
                                  F.col("skill_name").alias("s"))))
    sets = parts.agg(F.collect_set("d").alias("d"), F.collect_set("i").alias("i"),
                     F.collect_set("s").alias("s"))
    return (sets.select(F.explode("d").alias("date"), "i", "s")
            .select("date", F.explode("i").alias("interval"), "s")
            .select("date", "interval", F.explode("s").alias("skill_name")))


def mart_columns(k: str = "k", f: str = "f", p: str = "p", a: str = "a",
                 swap_acw: bool = False) -> list[Column]:
    """The 23 mart columns from the aligned measure sets.

    ``swap_acw`` puts the after-call values under the names that describe
    them (actual total as ``fact_talk_time_acw_s``, forecast per call as
    ``forecasted_talk_time_acw_s``)."""
    def c(alias, name):
        return F.col(f"{alias}.{name}")
    answered = c(k, "answered")
    return [
        F.col("mrf_target_id"), F.col("sip_group_id"), F.col("skill_target_id"),
        F.col("date"), F.substring(F.col("interval"), 1, 5).alias("interval"),
        answered.alias("answered_fact_calls"),
        answered.alias("fact_answered_calls_att_s"),
        answered.alias("fact_answered_calls_acw"),
        (c(k, "abandoned") + answered).alias("fact_calls"),
        c(k, "answered_within_sl").alias("answered_calls_within_sl"),
        c(f, "forecasted_calls").alias("forecasted_calls"),
        c(f, "forecasted_calls").alias("forecasted_calls_att"),
        c(f, "forecasted_calls").alias("forecasted_calls_acw"),
        c(f, "talk_per_call_s").alias("forecasted_talk_time_att_s"),
        c(k, "talk_time_s").alias("fact_talk_time_att_s"),
        # The after-call columns keep the published mart's naming: the actual
        # total sits under the forecast name and the forecast per-call value
        # under the actual name.
        *( [c(f, "after_call_per_call_s").alias("forecasted_talk_time_acw_s"),
            c(k, "after_call_work_s").alias("fact_talk_time_acw_s")] if swap_acw else
           [c(k, "after_call_work_s").alias("forecasted_talk_time_acw_s"),
            c(f, "after_call_per_call_s").alias("fact_talk_time_acw_s")]),
        c(p, "forecast").alias("forecasted_resources_rm"),
        c(p, "forecast").alias("forecasted_resources_absents"),
        c(p, "forecast_incl_shrinkage").alias("forecasted_resources_rm_incl_shrinkage"),
        c(p, "forecast_incl_shrinkage").alias("forecasted_resources_absents_incl_shrinkage"),
        c(p, "scheduled").alias("scheduled_resources_rm_plan_mc"),
        c(a, "scheduled_resources").alias("scheduled_resources_rm_default"),
    ]


def shift_date(value, days: int) -> dt.date:
    return as_date(value) + dt.timedelta(days=days)
