"""Reports across areas: one row per day for the whole operation, and the
service level of each region beside its outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.functions.arith import safe_ratio
from switchyard.functions.timefn import micros_between
from switchyard.operators import workforce as W
from switchyard.plans import incidents, sheets, tickets, workforce
from switchyard.sources.tables import read_table

COUNTS = ("incidents", "mails", "open_tickets", "created_tickets", "runs", "failed_runs")


def operations_daily(spark: SparkSession, root: str, zone: str = W.DEFAULT_ZONE) -> DataFrame:
    """Calls, service level, outages, mail, tickets and task runs of each day
    side by side; days without data keep their row.  Every area is summed to
    one row per day before the areas meet."""
    calls = workforce.queue_daily_kpis(spark, root, zone).groupBy("date").agg(
        *[F.sum(c).alias(c) for c in ("offered", "answered", "answered_within_sl")])
    outages = (incidents.with_outage_minutes(read_table(spark, root, "incidents"))
               .groupBy(F.to_date("event_start").alias("date"))
               .agg(F.count(F.lit(1)).alias("incidents"), F.sum("downtime").alias("downtime_min")))
    mails = read_table(spark, root, "mail").groupBy(F.to_date("sent_on").alias("date")).agg(
        F.count(F.lit(1)).alias("mails"))
    runs = read_table(spark, root, "run_log").groupBy(F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "Error").alias("failed_runs"))
    days = tickets.ticket_backlog_daily(spark, root)
    for area in (calls, outages, mails, runs):
        days = days.join(area, "date", "left")
    days = days.withColumns({c: F.coalesce(c, F.lit(0)) for c in COUNTS})
    return days.select(
        "date", "offered", "answered", "answered_within_sl",
        safe_ratio(F.col("answered_within_sl"), F.col("offered")).alias("service_level"),
        "incidents", "downtime_min", "mails", "open_tickets", "created_tickets", "runs", "failed_runs")


def outage_minutes_daily(log: DataFrame) -> DataFrame:
    """Per region and day: incidents open for some of it, minutes with at least
    one open, and operator minutes lost.  An incident over several days is cut
    at midnight; one without an end, or ended before it began, does not count."""
    day_start = F.col("date").cast("timestamp_ntz")
    parts = (log.where("event_end > event_start")
             .select("region", "staff", "event_start", "event_end",
                     F.explode(F.sequence(F.to_date("event_start"), F.to_date("event_end"))).alias("date"))
             .select("region", "date", "staff", F.greatest("event_start", day_start).alias("begin"),
                     F.least("event_end", F.date_add("date", 1).cast("timestamp_ntz")).alias("end"))
             .where("end > begin"))
    earlier = (Window.partitionBy("region", "date").orderBy("begin", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    covered = F.greatest("begin", F.max("end").over(earlier))
    parts = parts.withColumn("fresh", F.greatest(micros_between(covered, F.col("end")), F.lit(0)))
    lost = F.col("staff") * micros_between(F.col("begin"), F.col("end"))
    return parts.groupBy("region", "date").agg(
        F.count(F.lit(1)).alias("incidents"), (F.sum("fresh") / 60_000_000).alias("outage_min"),
        (F.sum(lost) / 60_000_000).alias("lost_operator_min"))


def region_outage_impact(spark: SparkSession, root: str) -> DataFrame:
    """Service level of each region and day beside the time its outages lasted."""
    service = sheets.site_daily_service(spark, root).groupBy("region", "date").agg(
        F.sum("queued").alias("queued"), F.sum("handled_in_target").alias("handled_in_target"))
    both = service.join(outage_minutes_daily(read_table(spark, root, "incidents")), ["region", "date"], "left")
    return both.select(
        "region", "date", "queued", "handled_in_target",
        safe_ratio(F.col("handled_in_target"), F.col("queued")).alias("service_level"),
        F.coalesce("incidents", F.lit(0)).alias("incidents"),
        F.coalesce("outage_min", F.lit(0.0)).alias("outage_min"),
        F.coalesce("lost_operator_min", F.lit(0.0)).alias("lost_operator_min"))


# Reference SQL (DuckDB).

OPERATIONS_DAILY_SQL = f"""
WITH t AS ({tickets.TICKET_BACKLOG_DAILY_SQL}),
c AS (SELECT date, SUM(offered) AS offered, SUM(answered) AS answered, SUM(answered_within_sl) AS hit
      FROM ({workforce.QUEUE_DAILY_KPIS_SQL}) GROUP BY date)
SELECT t.date, c.offered::BIGINT AS offered, c.answered::BIGINT AS answered, c.hit::BIGINT AS answered_within_sl,
  COALESCE(c.hit::DOUBLE / NULLIF(c.offered, 0), 0) AS service_level,
  (SELECT COUNT(*) FROM incidents WHERE event_start::DATE = t.date) AS incidents,
  (SELECT SUM((epoch_us(event_end) - epoch_us(event_start)) / 6e7 * staff) FROM incidents
   WHERE event_start::DATE = t.date) AS downtime_min,
  (SELECT COUNT(*) FROM mail WHERE sent_on::DATE = t.date) AS mails, t.open_tickets, t.created_tickets,
  (SELECT COUNT(*) FROM run_log WHERE ts::DATE = t.date) AS runs,
  (SELECT COUNT(*) FROM run_log WHERE ts::DATE = t.date AND status = 'Error') AS failed_runs
FROM t LEFT JOIN c ON c.date = t.date
"""

REGION_OUTAGE_IMPACT_SQL = f"""
WITH d AS (SELECT region, date, SUM(queued) AS queued, SUM(handled_in_target) AS handled_in_target
           FROM ({sheets.SITE_DAILY_SERVICE_SQL}) GROUP BY region, date),
x AS (SELECT d.region, d.date, i.staff, epoch_us(greatest(i.event_start, d.date::TIMESTAMP)) AS b,
        epoch_us(least(i.event_end, d.date::TIMESTAMP + INTERVAL 1 DAY)) AS e
      FROM d JOIN incidents i ON i.region = d.region AND i.event_end > i.event_start
        AND i.event_start < d.date::TIMESTAMP + INTERVAL 1 DAY AND i.event_end > d.date::TIMESTAMP),
u AS (SELECT *, MAX(e) OVER (PARTITION BY region, date ORDER BY b, e
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p FROM x),
s AS (SELECT region, date, COUNT(*) AS n, SUM(greatest(0, e - greatest(b, COALESCE(p, b)))) / 6e7 AS open_min,
        SUM(staff * (e - b)) / 6e7 AS lost FROM u GROUP BY region, date)
SELECT d.region, d.date, d.queued, d.handled_in_target,
  COALESCE(d.handled_in_target / NULLIF(d.queued, 0), 0) AS service_level, COALESCE(s.n, 0) AS incidents,
  COALESCE(s.open_min, 0)::DOUBLE AS outage_min, COALESCE(s.lost, 0)::DOUBLE AS lost_operator_min
FROM d LEFT JOIN s ON s.region = d.region AND s.date = d.date
"""
