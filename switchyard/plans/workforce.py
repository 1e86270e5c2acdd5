"""Workforce jobs: queue KPIs, forecasts and staffing per local interval, the
calendar spine, the interval mart (sparse, dense and refreshed), and daily
monitoring views over the whole period.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a
DataFrame.  The fact tables are scanned with a ``date_id`` range derived from
the zone bridge, dimensions are small and joined by the planner's size check
(broadcast when small, sort-merge beyond), and every fact is aggregated to
the mart grain before facts meet each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.arith import ratio_or_null, safe_ratio
from switchyard.operators import workforce as W
from switchyard.operators.erlang import agents_needed
from switchyard.operators.tables import publish_version, read_current, read_version, replace_parts, replace_window
from switchyard.session import run_folder
from switchyard.sources.tables import read_table


class _Star:
    """The five star tables of one folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, root: str, zone: str):
        self.queue_stats = read_table(spark, root, "queue_stats")
        self.workload_forecast = read_table(spark, root, "workload_forecast")
        self.staff_schedule = read_table(spark, root, "staff_schedule")
        self.bridge = read_table(spark, root, "interval_bridge")
        self.queue_skills = read_table(spark, root, "queue_skills")
        self.zone = W.zone_bridge(self.bridge, zone)
        self._bounds = {}

    def window(self, as_of):
        """Bridge rows of the window ending at ``as_of`` and the UTC date
        range they cover."""
        return self.dates(*W.window_dates(as_of))

    def dates(self, first, last):
        """Bridge rows with a local date from ``first`` to ``last`` and the UTC
        date range they cover (computed once per range, reused by every fact
        scan)."""
        bridge = self.zone.where(F.col("local_date").between(F.lit(first), F.lit(last)))
        key = (str(first), str(last))
        if key not in self._bounds:
            self._bounds[key] = W.utc_date_bounds(bridge)
        return bridge, self._bounds[key]


def _queue_kpis(star: _Star, as_of, skills, dates=None) -> DataFrame:
    bridge, bounds = star.dates(*dates) if dates else star.window(as_of)
    facts = W.localize(W.prune_to(star.queue_stats, bounds), bridge)
    return W.queue_kpis_from(facts, W.queue_links(star.queue_skills, skills))


def _skill_facts(star: _Star, fact: DataFrame, as_of, skills, scenario, dates=None) -> DataFrame:
    bridge, bounds = star.dates(*dates) if dates else star.window(as_of)
    facts = W.localize(W.prune_to(fact.where(F.col("skill_id").isin(list(skills))), bounds),
                       bridge)
    return W.skill_fact_by_name(facts, W.skill_names(star.queue_skills, skills), scenario)


def queue_kpis(spark: SparkSession, root: str, as_of=W.DEFAULT_AS_OF,
               zone: str = W.DEFAULT_ZONE,
               skills: Sequence[int] = W.DEFAULT_SKILLS) -> DataFrame:
    """Actual queue KPIs per local date, interval and skill over the window."""
    return _queue_kpis(_Star(spark, root, zone), as_of, skills)


def forecast_workload(spark: SparkSession, root: str, as_of=W.DEFAULT_AS_OF,
                      zone: str = W.DEFAULT_ZONE,
                      skills: Sequence[int] = W.DEFAULT_SKILLS,
                      scenario: int = 3) -> DataFrame:
    """Forecast calls and handling seconds per call (scenario 3 by default)."""
    star = _Star(spark, root, zone)
    return W.forecast_workload_from(
        _skill_facts(star, star.workload_forecast, as_of, skills, scenario))


def planned_staffing(spark: SparkSession, root: str, as_of=W.DEFAULT_AS_OF,
                     zone: str = W.DEFAULT_ZONE,
                     skills: Sequence[int] = W.DEFAULT_SKILLS,
                     scenario: int = 3, interval_minutes: float = 30.0) -> DataFrame:
    """Planned agents per half hour: forecast, with shrinkage, scheduled."""
    star = _Star(spark, root, zone)
    return W.planned_staffing_from(
        _skill_facts(star, star.staff_schedule, as_of, skills, scenario), interval_minutes)


def actual_staffing(spark: SparkSession, root: str, as_of=W.DEFAULT_AS_OF,
                    zone: str = W.DEFAULT_ZONE,
                    skills: Sequence[int] = W.DEFAULT_SKILLS,
                    scenario: int = 2) -> DataFrame:
    """Scheduled agents per quarter hour (scenario 2 by default)."""
    star = _Star(spark, root, zone)
    return W.actual_staffing_from(
        _skill_facts(star, star.staff_schedule, as_of, skills, scenario))


def calendar_spine(spark: SparkSession, root: str, as_of=W.DEFAULT_AS_OF,
                   skills: Sequence[int] = W.DEFAULT_SKILLS) -> DataFrame:
    """Window date x interval name x listed skill name."""
    return W.calendar_spine_from(read_table(spark, root, "interval_bridge"),
                                 read_table(spark, root, "queue_skills"), as_of, skills)


def _measures(star: _Star, as_of, skills, dates=None):
    k = _queue_kpis(star, as_of, skills, dates)
    f = W.forecast_workload_from(
        _skill_facts(star, star.workload_forecast, as_of, skills, 3, dates))
    staff = W.staffing_from(_skill_facts(star, star.staff_schedule, as_of, skills, (2, 3), dates))
    return k, f, staff


def _align(base: DataFrame, f: DataFrame, staff: DataFrame) -> DataFrame:
    keys = ["date", "interval", "skill_name"]
    return (base.join(f.alias("f"), keys, "left")
            .join(staff.alias("p"), keys, "left"))


def mart_for(star: _Star, as_of, skills, dates=None, swap_acw: bool = False) -> DataFrame:
    """The mart of the window ending at ``as_of`` (or of the local dates
    ``dates = (first, last)``)."""
    k, f, staff = _measures(star, as_of, skills, dates)
    targets = W.skill_targets(star.queue_skills, skills).drop("skill_name")
    base = k.alias("k").join(targets, "skill_id", "inner")
    return _align(base, f, staff).select(*W.mart_columns(a="p", swap_acw=swap_acw))


def workforce_mart(spark: SparkSession, root: str, as_of=W.DEFAULT_AS_OF,
                   zone: str = W.DEFAULT_ZONE,
                   skills: Sequence[int] = W.DEFAULT_SKILLS, swap_acw: bool = False) -> DataFrame:
    """Interval mart: actuals with their forecasts and staffing per local
    date, half hour and mapped skill; cells without actual calls give no row."""
    return mart_for(_Star(spark, root, zone), as_of, skills, swap_acw=swap_acw)


def workforce_mart_dense(spark: SparkSession, root: str, as_of=W.DEFAULT_AS_OF,
                         zone: str = W.DEFAULT_ZONE,
                         skills: Sequence[int] = W.DEFAULT_SKILLS) -> DataFrame:
    """The mart over every calendar-spine cell of a mapped skill."""
    star = _Star(spark, root, zone)
    k, f, staff = _measures(star, as_of, skills)
    spine = W.calendar_spine_from(star.bridge, star.queue_skills, as_of, skills)
    targets = W.skill_targets(star.queue_skills, skills).drop("skill_id").distinct()
    base = (spine.join(targets, "skill_name", "inner")
            .join(k.drop("skill_id").alias("k"), ["date", "interval", "skill_name"], "left"))
    return _align(base, f, staff).select(*W.mart_columns(a="p"))


def workforce_mart_refresh(spark: SparkSession, root: str,
                           first_as_of=W.shift_date(W.DEFAULT_AS_OF, -2),
                           as_of=W.DEFAULT_AS_OF, zone: str = W.DEFAULT_ZONE,
                           skills: Sequence[int] = W.DEFAULT_SKILLS) -> DataFrame:
    """The mart table after a load for ``first_as_of`` then one for ``as_of``:
    the later batch replaces, per region, every stored row on or after its
    first date."""
    star = _Star(spark, root, zone)
    first_lo, first_hi = W.window_dates(first_as_of)
    lo, hi = W.window_dates(as_of)
    # Every measure is grouped by local date, so the mart of a window is the
    # mart of a wider range restricted to the window's dates: one set of fact
    # aggregates serves both loads (the second use reuses its exchanges).
    both = mart_for(star, as_of, skills, dates=(min(first_lo, lo), max(first_hi, hi)))
    target = both.where(F.col("date").between(F.lit(first_lo), F.lit(first_hi)))
    batch = both.where(F.col("date").between(F.lit(lo), F.lit(hi)))
    return replace_window(target, batch, "mrf_target_id", "date", since=lo)


def publish_mart(spark: SparkSession, root: str, mart_dir: str, as_of=W.DEFAULT_AS_OF,
                 zone: str = W.DEFAULT_ZONE, skills: Sequence[int] = W.DEFAULT_SKILLS,
                 version: int | None = None) -> str:
    """Load the mart for ``as_of`` into the stored mart table: rows of the
    batch's regions dated on or after its first date are replaced.

    The result is a new version of the whole table.  Days before the batch are
    neither read nor written again, and earlier versions stay readable."""
    batch, since = workforce_mart(spark, root, as_of, zone, skills), W.window_dates(as_of)[0]

    def from_since(day: str) -> bool:
        return day >= str(since)

    current = read_current(spark, mart_dir, before=version, parts=from_since)
    table = batch if current is None else replace_window(
        current.select(*batch.columns), batch, "mrf_target_id", "date", since=since)
    return replace_parts(table, mart_dir, F.date_format("date", "yyyy-MM-dd"), from_since, version)


def mart_publish(spark: SparkSession, root: str,
                 refreshes: Sequence = (W.shift_date(W.DEFAULT_AS_OF, -2), W.DEFAULT_AS_OF)) -> DataFrame:
    """Every version of a mart table that is refreshed for one date after the other."""
    mart_dir = run_folder(spark, "mart")
    for version, as_of in enumerate(refreshes, 1):
        publish_mart(spark, root, mart_dir, as_of, version=version)
    versions = [read_version(spark, mart_dir, v).select(F.lit(v).alias("version"), "*")
                for v in range(1, len(refreshes) + 1)]
    return reduce(DataFrame.unionByName, versions)


def _whole_period_queue_facts(star: _Star) -> DataFrame:
    return W.localize(star.queue_stats, star.zone)


def service_level_daily(spark: SparkSession, root: str,
                        zone: str = W.DEFAULT_ZONE) -> DataFrame:
    """Daily service level and abandon rate per skill, all skills and dates."""
    star = _Star(spark, root, zone)
    facts = _whole_period_queue_facts(star).join(W.queue_links(star.queue_skills), "queue_id")
    sums = facts.groupBy(F.col("local_date").alias("date"), "skill_id").agg(
        F.sum(W.offered_expr()).alias("offered"), F.sum("abandoned_calls").alias("abandoned"),
        F.sum("answered_calls").alias("answered"),
        F.sum("answered_calls_within_sl").alias("answered_within_sl"))
    return sums.select(
        "date", "skill_id", F.col("offered").cast("bigint").alias("offered"),
        F.col("abandoned").cast("bigint").alias("abandoned"),
        F.col("answered").cast("bigint").alias("answered"),
        F.col("answered_within_sl").cast("bigint").alias("answered_within_sl"),
        safe_ratio(F.col("answered_within_sl"), F.col("offered")).alias("service_level"),
        safe_ratio(F.col("abandoned"), F.col("offered")).alias("abandon_rate"))


def queue_daily_kpis(spark: SparkSession, root: str,
                     zone: str = W.DEFAULT_ZONE) -> DataFrame:
    """Daily KPIs per queue, without the skill fan-out."""
    star = _Star(spark, root, zone)
    sums = _whole_period_queue_facts(star).groupBy(
        F.col("local_date").alias("date"), "queue_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(W.offered_expr()).alias("offered"),
        F.sum("answered_calls").alias("answered"),
        F.sum("answered_calls_within_sl").alias("answered_within_sl"),
        F.sum("talk_time_s").alias("talk_time_s"))
    return sums.select(
        "date", "queue_id", "rows", F.col("offered").cast("bigint").alias("offered"),
        F.col("answered").cast("bigint").alias("answered"),
        F.col("answered_within_sl").cast("bigint").alias("answered_within_sl"),
        F.col("talk_time_s").cast("bigint").alias("talk_time_s"),
        safe_ratio(F.col("answered_within_sl"), F.col("offered")).alias("service_level"),
        ratio_or_null(F.col("talk_time_s"), F.col("answered")).alias("avg_talk_s"))


def forecast_accuracy(spark: SparkSession, root: str, zone: str = W.DEFAULT_ZONE,
                      scenario: int = 3) -> DataFrame:
    """Daily actual offered calls against forecast calls per skill."""
    star = _Star(spark, root, zone)
    actual = (_whole_period_queue_facts(star).join(W.queue_links(star.queue_skills), "queue_id")
              .groupBy(F.col("local_date").alias("date"), "skill_id")
              .agg(F.sum(W.offered_expr()).cast("bigint").alias("actual_offered")))
    forecast = (W.localize(star.workload_forecast.where(F.col("scenario_id") == scenario),
                           star.zone)
                .groupBy(F.col("local_date").alias("date"), "skill_id")
                .agg(F.sum("forecasted_calls").alias("forecasted_calls")))
    both = actual.join(forecast, ["date", "skill_id"], "full")
    return both.select(
        "date", "skill_id", "actual_offered", "forecasted_calls",
        ratio_or_null(F.abs(F.col("actual_offered") - F.col("forecasted_calls")),
                      F.col("forecasted_calls")).alias("abs_pct_error"))


def staffing_gap(spark: SparkSession, root: str, zone: str = W.DEFAULT_ZONE,
                 scenario: int = 3) -> DataFrame:
    """Scheduled minus required staff minutes per local date, interval and skill."""
    star = _Star(spark, root, zone)
    sums = (W.localize(star.staff_schedule.where(F.col("scenario_id") == scenario), star.zone)
            .groupBy(F.col("local_date").alias("date"),
                     F.col("local_interval_name").alias("interval"), "skill_id")
            .agg(F.sum("scheduled_resources_m").alias("scheduled_m"),
                 F.sum("forecasted_resources_incl_shrinkage_m").alias("required_m")))
    return sums.withColumn("gap_m", F.col("scheduled_m") - F.col("required_m"))


def required_agents(spark: SparkSession, root: str, zone: str = W.DEFAULT_ZONE, scenario: int = 3,
                    target: float = 0.8, within_s: float = 20) -> DataFrame:
    """Agents that answer ``target`` of each half hour's forecast calls within
    ``within_s`` seconds, against those scheduled."""
    star, cell = _Star(spark, root, zone), ["date", "interval", "skill_id"]

    def localized(fact: DataFrame) -> DataFrame:
        return W.localize(fact.where(F.col("scenario_id") == scenario), star.zone).withColumns(
            {"date": F.col("local_date"), "interval": F.col("local_interval_name")})

    seconds = [F.coalesce(F.sum(c), F.lit(0.0)) for c in ("forecasted_talk_time_s", "forecasted_after_call_work_s")]
    forecast = localized(star.workload_forecast).groupBy(*cell).agg(
        F.sum("forecasted_calls").alias("calls"), (seconds[0] + seconds[1]).alias("work_s"))
    scheduled = localized(star.staff_schedule).groupBy(*cell).agg((F.sum("scheduled_resources_m") / 30).alias("scheduled"))
    busy = (F.col("calls") > 0) & (F.col("work_s") > 0)
    need = forecast.select(*cell, "calls", F.when(busy, F.col("work_s") / F.col("calls")).alias("aht_s"),
                           (F.col("work_s") / 1800).alias("load"))
    need = need.withColumn("need", agents_needed(target, within_s)("load", "aht_s"))
    return need.join(scheduled, cell, "left").select(
        *cell, "calls", "aht_s", "load", "need.agents", "need.service_level", "scheduled",
        (F.col("scheduled") - F.col("need.agents")).alias("gap"))


def handle_time_quantiles(spark: SparkSession, root: str, accuracy: int = 100000) -> DataFrame:
    """Approximate median and 90th percentile of talk seconds per answered
    call, per skill.  ``percentile_approx`` merges per-partition sketches, so a
    skill holding a large share of rows never gathers its values in one task."""
    qs = read_table(spark, root, "queue_stats")
    links = W.queue_links(read_table(spark, root, "queue_skills")).drop("skill_name")
    values = (qs.where((F.col("answered_calls") > 0) & F.col("talk_time_s").isNotNull())
              .select("queue_id", (F.col("talk_time_s") / F.col("answered_calls")).alias("v"))
              .join(links, "queue_id"))
    agg = values.groupBy("skill_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("v", [0.5, 0.9], accuracy).alias("q"))
    return agg.select("skill_id", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def interval_arrival_profile(spark: SparkSession, root: str,
                             zone: str = W.DEFAULT_ZONE) -> DataFrame:
    """Arrival pattern per skill, weekday and local half hour: how many days
    were observed and the mean and peak offered calls per day, the usual
    starting point of an interval forecast."""
    star = _Star(spark, root, zone)
    cells = (_whole_period_queue_facts(star).join(W.queue_links(star.queue_skills), "queue_id")
             .groupBy("skill_id", F.col("local_date").alias("date"),
                      F.col("local_interval_name").alias("interval"))
             .agg(F.sum(W.offered_expr()).alias("offered")))
    return (cells.groupBy("skill_id", F.date_format("date", "EEEE").alias("weekday"), "interval")
            .agg(F.count(F.lit(1)).alias("days"), F.avg("offered").alias("avg_offered"),
                 F.max("offered").cast("bigint").alias("max_offered")))


VALIDATION_REASONS = ("unbridged", "unknown_queue", "missing_counter", "inconsistent")


def queue_stats_checks(queue_stats: DataFrame, bridge_zone: DataFrame,
                       queue_skills: DataFrame) -> DataFrame:
    """Each queue_stats row with the array of checks it fails."""
    bridged = bridge_zone.select("date_id", "interval_id").distinct().withColumn("_b", F.lit(True))
    known = (queue_skills.where(F.col("queue_id").isNotNull()).select("queue_id").distinct()
             .withColumn("_q", F.lit(True)))
    rows = (queue_stats.join(bridged, ["date_id", "interval_id"], "left")
            .join(known, "queue_id", "left"))
    inconsistent = (
        F.coalesce(F.col("answered_calls") + F.col("abandoned_calls")
                   > F.col("offered_calls") + F.col("overflow_in_calls"), F.lit(False))
        | F.coalesce(F.col("answered_calls_within_sl") > F.col("answered_calls"), F.lit(False)))
    reasons = F.array_compact(F.array(
        F.when(F.col("_b").isNull(), F.lit("unbridged")),
        F.when(F.col("_q").isNull(), F.lit("unknown_queue")),
        F.when(F.col("offered_calls").isNull() | F.col("answered_calls").isNull(),
               F.lit("missing_counter")),
        F.when(inconsistent, F.lit("inconsistent"))))
    return rows.withColumn("reasons", reasons).drop("_b", "_q")


def queue_stats_validation(spark: SparkSession, root: str,
                           zone: str = W.DEFAULT_ZONE) -> DataFrame:
    """One row per queue_stats row and failed check, with the row's ids."""
    star = _Star(spark, root, zone)
    checked = queue_stats_checks(star.queue_stats, star.zone, star.queue_skills)
    return checked.select("date_id", "interval_id", "queue_id",
                          F.explode("reasons").alias("reason"))


def split_queue_stats(spark: SparkSession, root: str, clean_path: str, quarantine_path: str,
                      zone: str = W.DEFAULT_ZONE, version: int | None = None) -> None:
    """Write rows failing no check to ``clean_path`` and failing rows, with
    their reasons, to ``quarantine_path``.  Each run publishes a new version
    of both; a replay that names its ``version`` again adds nothing."""
    star = _Star(spark, root, zone)
    checked = queue_stats_checks(star.queue_stats, star.zone, star.queue_skills)
    publish_version(checked.where(F.size("reasons") == 0).drop("reasons"), clean_path, version)
    publish_version(checked.where(F.size("reasons") > 0), quarantine_path, version)


# Reference SQL (DuckDB) for the default parameters: as_of 2026-03-16, zone
# 'Russian Standard Time', skills 10, 3, 187, 198, 191, 189, 25.

_WINDOW_BRIDGE = """
  SELECT date_id, interval_id, local_date, local_interval_name FROM interval_bridge
  WHERE time_zone_code = 'Russian Standard Time'
    AND local_date BETWEEN DATE '{lo}' AND DATE '{hi}'"""
_SKILLS = "(10, 3, 187, 198, 191, 189, 25)"

QUEUE_KPIS_SQL = f"""
WITH b AS ({_WINDOW_BRIDGE.format(lo='2026-03-14', hi='2026-03-16')}),
l AS (SELECT queue_id, skill_id, skill_name FROM queue_skills
      WHERE skill_id IN {_SKILLS} AND queue_id IS NOT NULL)
SELECT b.local_date AS date, b.local_interval_name AS interval, l.skill_id, l.skill_name,
  CAST(SUM(q.offered_calls + q.overflow_in_calls) AS BIGINT) AS offered,
  CAST(SUM(q.abandoned_calls) AS BIGINT) AS abandoned,
  CAST(SUM(q.answered_calls) AS BIGINT) AS answered,
  CAST(SUM(q.answered_calls_within_sl) AS BIGINT) AS answered_within_sl,
  COALESCE(CAST(SUM(q.answered_calls_within_sl) AS DOUBLE)
           / NULLIF(SUM(q.offered_calls + q.overflow_in_calls), 0), 0) AS service_level,
  CAST(COALESCE(SUM(q.talk_time_s), 0) AS BIGINT) AS talk_time_s,
  CAST(COALESCE(SUM(q.after_call_work_s), 0) AS BIGINT) AS after_call_work_s
FROM queue_stats q JOIN b USING (date_id, interval_id) JOIN l USING (queue_id)
GROUP BY ALL
"""

_SKILL_FACTS = """
  SELECT b.local_date AS date, b.local_interval_name AS interval, n.skill_name, f.*
  FROM {table} f JOIN b USING (date_id, interval_id)
  JOIN (SELECT DISTINCT skill_id, skill_name FROM queue_skills) n USING (skill_id)
  WHERE f.skill_id IN {skills} AND f.scenario_id = {scenario}"""

FORECAST_WORKLOAD_SQL = f"""
WITH b AS ({_WINDOW_BRIDGE.format(lo='2026-03-14', hi='2026-03-16')}),
x AS ({_SKILL_FACTS.format(table='workload_forecast', skills=_SKILLS, scenario=3)})
SELECT date, interval, skill_name, SUM(forecasted_calls) AS forecasted_calls,
  COALESCE(SUM(forecasted_talk_time_s) / NULLIF(SUM(forecasted_calls), 0), 0) AS talk_per_call_s,
  COALESCE(SUM(forecasted_after_call_work_s) / NULLIF(SUM(forecasted_calls), 0), 0)
    AS after_call_per_call_s
FROM x GROUP BY ALL
"""

PLANNED_STAFFING_SQL = f"""
WITH b AS ({_WINDOW_BRIDGE.format(lo='2026-03-14', hi='2026-03-16')}),
x AS ({_SKILL_FACTS.format(table='staff_schedule', skills=_SKILLS, scenario=3)})
SELECT date, interval, skill_name, SUM(forecasted_resources_m) / 30 AS forecast,
  SUM(forecasted_resources_incl_shrinkage_m) / 30 AS forecast_incl_shrinkage,
  SUM(scheduled_resources_m) / 30 AS scheduled
FROM x GROUP BY ALL
"""

ACTUAL_STAFFING_SQL = f"""
WITH b AS ({_WINDOW_BRIDGE.format(lo='2026-03-14', hi='2026-03-16')}),
x AS ({_SKILL_FACTS.format(table='staff_schedule', skills=_SKILLS, scenario=2)})
SELECT date, interval, skill_name, SUM(scheduled_resources_m) / 60 * 4 AS scheduled_resources
FROM x GROUP BY ALL
"""

CALENDAR_SPINE_SQL = f"""
SELECT d.date, i.interval, s.skill_name FROM
  (SELECT DISTINCT date_date AS date FROM interval_bridge
   WHERE date_date BETWEEN DATE '2026-03-14' AND DATE '2026-03-16') d,
  (SELECT DISTINCT interval_name AS interval FROM interval_bridge) i,
  (SELECT DISTINCT skill_name FROM queue_skills WHERE skill_id IN {_SKILLS}) s
"""


def _mart_sql(lo: str, hi: str, dense: bool) -> str:
    window = _WINDOW_BRIDGE.format(lo=lo, hi=hi)
    base = (f"""
  FROM ({CALENDAR_SPINE_SQL.replace("2026-03-14", lo).replace("2026-03-16", hi)}) s
  JOIN (SELECT DISTINCT skill_name, mrf_target_id, sip_group_id, skill_target_id FROM t) t
    USING (skill_name)
  LEFT JOIN k USING (date, interval, skill_name)""" if dense else """
  FROM k JOIN (SELECT skill_id, mrf_target_id, sip_group_id, skill_target_id FROM t) t
    USING (skill_id)""")
    return f"""
WITH b AS ({window}),
l AS (SELECT queue_id, skill_id, skill_name FROM queue_skills
      WHERE skill_id IN {_SKILLS} AND queue_id IS NOT NULL),
t AS (SELECT DISTINCT skill_id, skill_name, mrf_target_id, sip_group_id, skill_target_id
      FROM queue_skills WHERE skill_id IN {_SKILLS} AND mrf_target_id IS NOT NULL
      AND sip_group_id IS NOT NULL AND skill_target_id IS NOT NULL),
k AS (SELECT b.local_date AS date, b.local_interval_name AS interval, l.skill_id, l.skill_name,
        SUM(q.abandoned_calls) AS abandoned, SUM(q.answered_calls) AS answered,
        SUM(q.answered_calls_within_sl) AS answered_within_sl,
        COALESCE(SUM(q.talk_time_s), 0) AS talk_time_s,
        COALESCE(SUM(q.after_call_work_s), 0) AS after_call_work_s
      FROM queue_stats q JOIN b USING (date_id, interval_id) JOIN l USING (queue_id)
      GROUP BY ALL),
wf AS ({_SKILL_FACTS.format(table='workload_forecast', skills=_SKILLS, scenario=3)}),
f AS (SELECT date, interval, skill_name, SUM(forecasted_calls) AS calls,
        COALESCE(SUM(forecasted_talk_time_s) / NULLIF(SUM(forecasted_calls), 0), 0) AS talk,
        COALESCE(SUM(forecasted_after_call_work_s) / NULLIF(SUM(forecasted_calls), 0), 0) AS acw
      FROM wf GROUP BY ALL),
s3 AS ({_SKILL_FACTS.format(table='staff_schedule', skills=_SKILLS, scenario=3)}),
p AS (SELECT date, interval, skill_name, SUM(forecasted_resources_m) / 30 AS fc,
        SUM(forecasted_resources_incl_shrinkage_m) / 30 AS fs, SUM(scheduled_resources_m) / 30 AS sc
      FROM s3 GROUP BY ALL),
s2 AS ({_SKILL_FACTS.format(table='staff_schedule', skills=_SKILLS, scenario=2)}),
a AS (SELECT date, interval, skill_name, SUM(scheduled_resources_m) / 60 * 4 AS sr
      FROM s2 GROUP BY ALL)
SELECT t.mrf_target_id, t.sip_group_id, t.skill_target_id, date, substr(interval, 1, 5) AS interval,
  CAST(k.answered AS BIGINT) AS answered_fact_calls,
  CAST(k.answered AS BIGINT) AS fact_answered_calls_att_s,
  CAST(k.answered AS BIGINT) AS fact_answered_calls_acw,
  CAST(k.abandoned + k.answered AS BIGINT) AS fact_calls,
  CAST(k.answered_within_sl AS BIGINT) AS answered_calls_within_sl,
  f.calls AS forecasted_calls, f.calls AS forecasted_calls_att, f.calls AS forecasted_calls_acw,
  f.talk AS forecasted_talk_time_att_s, CAST(k.talk_time_s AS BIGINT) AS fact_talk_time_att_s,
  CAST(k.after_call_work_s AS BIGINT) AS forecasted_talk_time_acw_s, f.acw AS fact_talk_time_acw_s,
  p.fc AS forecasted_resources_rm, p.fc AS forecasted_resources_absents,
  p.fs AS forecasted_resources_rm_incl_shrinkage, p.fs AS forecasted_resources_absents_incl_shrinkage,
  p.sc AS scheduled_resources_rm_plan_mc, a.sr AS scheduled_resources_rm_default
  {base}
  LEFT JOIN f USING (date, interval, skill_name)
  LEFT JOIN p USING (date, interval, skill_name)
  LEFT JOIN a USING (date, interval, skill_name)
"""


WORKFORCE_MART_SQL = _mart_sql("2026-03-14", "2026-03-16", dense=False)
WORKFORCE_MART_DENSE_SQL = _mart_sql("2026-03-14", "2026-03-16", dense=True)
WORKFORCE_MART_REFRESH_SQL = f"""
WITH old AS ({_mart_sql("2026-03-12", "2026-03-14", dense=False)}),
new AS ({WORKFORCE_MART_SQL})
SELECT * FROM old WHERE NOT (date >= DATE '2026-03-14'
  AND mrf_target_id IN (SELECT mrf_target_id FROM new WHERE mrf_target_id IS NOT NULL))
UNION ALL SELECT * FROM new
"""

MART_PUBLISH_SQL = f"""
SELECT 1 AS version, * FROM ({_mart_sql("2026-03-12", "2026-03-14", dense=False)})
UNION ALL SELECT 2, * FROM ({WORKFORCE_MART_REFRESH_SQL})
"""

#: The same formula by summation, started from the largest term so that nothing overflows.
_ERLANG_TERMS = """list_sum(list_transform(generate_series(0, n - 1), lambda k:
    exp(k * ln(load) - lgamma(k + 1) - n * ln(load) + lgamma(n + 1))))"""
REQUIRED_AGENTS_SQL = f"""
WITH z AS (SELECT date_id, interval_id, local_date, local_interval_name FROM interval_bridge WHERE time_zone_code = '{{zone}}'),
f AS (SELECT local_date AS date, local_interval_name AS interval, skill_id, SUM(forecasted_calls) AS calls,
    COALESCE(SUM(forecasted_talk_time_s), 0) + COALESCE(SUM(forecasted_after_call_work_s), 0) AS w
  FROM workload_forecast JOIN z USING (date_id, interval_id) WHERE scenario_id = 3 GROUP BY ALL),
s AS (SELECT local_date AS date, local_interval_name AS interval, skill_id, SUM(scheduled_resources_m) / 30 AS scheduled
  FROM staff_schedule JOIN z USING (date_id, interval_id) WHERE scenario_id = 3 GROUP BY ALL),
g AS (SELECT *, CASE WHEN calls > 0 AND w > 0 THEN w / calls END AS aht_s, w / 1800 AS load FROM f),
n AS (SELECT *, UNNEST(generate_series(CAST(floor(load) AS BIGINT) + 1, CAST(ceil(load + 4 * sqrt(load)) AS BIGINT) + 4)) AS n
  FROM (SELECT DISTINCT load, aht_s FROM g WHERE aht_s IS NOT NULL)),
l AS (SELECT load, aht_s, n, 1 - (n / (n - load)) / (n / (n - load) + {_ERLANG_TERMS}) * exp(-20 * (n - load) / aht_s) AS level FROM n),
b AS (SELECT load, aht_s, MIN(n) AS n, arg_min(level, n) AS level FROM l WHERE level >= 0.8 GROUP BY ALL)
SELECT date, interval, skill_id, calls, g.aht_s, g.load, CAST(COALESCE(b.n, 0) AS INTEGER) AS agents,
  b.level AS service_level, scheduled, scheduled - COALESCE(b.n, 0) AS gap
FROM g LEFT JOIN b ON b.load = g.load AND b.aht_s = g.aht_s LEFT JOIN s USING (date, interval, skill_id)
""".replace("{zone}", W.DEFAULT_ZONE)

_ZONE_BRIDGE = """SELECT date_id, interval_id, local_date, local_interval_name
  FROM interval_bridge WHERE time_zone_code = 'Russian Standard Time'"""

SERVICE_LEVEL_DAILY_SQL = f"""
WITH b AS ({_ZONE_BRIDGE}),
l AS (SELECT queue_id, skill_id FROM queue_skills WHERE queue_id IS NOT NULL)
SELECT b.local_date AS date, l.skill_id,
  CAST(SUM(offered_calls + overflow_in_calls) AS BIGINT) AS offered,
  CAST(SUM(abandoned_calls) AS BIGINT) AS abandoned,
  CAST(SUM(answered_calls) AS BIGINT) AS answered,
  CAST(SUM(answered_calls_within_sl) AS BIGINT) AS answered_within_sl,
  COALESCE(CAST(SUM(answered_calls_within_sl) AS DOUBLE)
           / NULLIF(SUM(offered_calls + overflow_in_calls), 0), 0) AS service_level,
  COALESCE(CAST(SUM(abandoned_calls) AS DOUBLE)
           / NULLIF(SUM(offered_calls + overflow_in_calls), 0), 0) AS abandon_rate
FROM queue_stats JOIN b USING (date_id, interval_id) JOIN l USING (queue_id)
GROUP BY ALL
"""

QUEUE_DAILY_KPIS_SQL = f"""
WITH b AS ({_ZONE_BRIDGE})
SELECT b.local_date AS date, queue_id, COUNT(*) AS rows,
  CAST(SUM(offered_calls + overflow_in_calls) AS BIGINT) AS offered,
  CAST(SUM(answered_calls) AS BIGINT) AS answered,
  CAST(SUM(answered_calls_within_sl) AS BIGINT) AS answered_within_sl,
  CAST(SUM(talk_time_s) AS BIGINT) AS talk_time_s,
  COALESCE(CAST(SUM(answered_calls_within_sl) AS DOUBLE)
           / NULLIF(SUM(offered_calls + overflow_in_calls), 0), 0) AS service_level,
  CAST(SUM(talk_time_s) AS DOUBLE) / NULLIF(SUM(answered_calls), 0) AS avg_talk_s
FROM queue_stats JOIN b USING (date_id, interval_id)
GROUP BY ALL
"""

FORECAST_ACCURACY_SQL = f"""
WITH b AS ({_ZONE_BRIDGE}),
a AS (SELECT b.local_date AS date, l.skill_id,
        CAST(SUM(offered_calls + overflow_in_calls) AS BIGINT) AS actual_offered
      FROM queue_stats JOIN b USING (date_id, interval_id)
      JOIN (SELECT queue_id, skill_id FROM queue_skills WHERE queue_id IS NOT NULL) l
      USING (queue_id) GROUP BY ALL),
f AS (SELECT b.local_date AS date, skill_id, SUM(forecasted_calls) AS forecasted_calls
      FROM workload_forecast JOIN b USING (date_id, interval_id)
      WHERE scenario_id = 3 GROUP BY ALL)
SELECT date, skill_id, actual_offered, forecasted_calls,
  ABS(actual_offered - forecasted_calls) / NULLIF(forecasted_calls, 0) AS abs_pct_error
FROM a FULL JOIN f USING (date, skill_id)
"""

STAFFING_GAP_SQL = f"""
WITH b AS ({_ZONE_BRIDGE})
SELECT b.local_date AS date, b.local_interval_name AS interval, skill_id,
  SUM(scheduled_resources_m) AS scheduled_m,
  SUM(forecasted_resources_incl_shrinkage_m) AS required_m,
  SUM(scheduled_resources_m) - SUM(forecasted_resources_incl_shrinkage_m) AS gap_m
FROM staff_schedule JOIN b USING (date_id, interval_id)
WHERE scenario_id = 3 GROUP BY ALL
"""

INTERVAL_ARRIVAL_PROFILE_SQL = f"""
WITH b AS ({_ZONE_BRIDGE}),
c AS (SELECT l.skill_id, b.local_date AS date, b.local_interval_name AS interval,
        SUM(offered_calls + overflow_in_calls) AS offered
      FROM queue_stats JOIN b USING (date_id, interval_id)
      JOIN (SELECT queue_id, skill_id FROM queue_skills WHERE queue_id IS NOT NULL) l USING (queue_id)
      GROUP BY ALL)
SELECT skill_id, dayname(date) AS weekday, interval, COUNT(*) AS days,
  AVG(offered) AS avg_offered, CAST(MAX(offered) AS BIGINT) AS max_offered
FROM c GROUP BY ALL
"""

QUEUE_STATS_VALIDATION_SQL = f"""
WITH b AS (SELECT DISTINCT date_id, interval_id FROM ({_ZONE_BRIDGE})),
q AS (SELECT DISTINCT queue_id FROM queue_skills WHERE queue_id IS NOT NULL),
r AS (SELECT s.*, b.date_id IS NOT NULL AS bridged, q.queue_id IS NOT NULL AS known
      FROM queue_stats s LEFT JOIN b USING (date_id, interval_id) LEFT JOIN q USING (queue_id))
SELECT date_id, interval_id, queue_id, 'unbridged' AS reason FROM r WHERE NOT bridged
UNION ALL SELECT date_id, interval_id, queue_id, 'unknown_queue' FROM r WHERE NOT known
UNION ALL SELECT date_id, interval_id, queue_id, 'missing_counter' FROM r
  WHERE offered_calls IS NULL OR answered_calls IS NULL
UNION ALL SELECT date_id, interval_id, queue_id, 'inconsistent' FROM r
  WHERE COALESCE(answered_calls + abandoned_calls > offered_calls + overflow_in_calls, FALSE)
     OR COALESCE(answered_calls_within_sl > answered_calls, FALSE)
"""
