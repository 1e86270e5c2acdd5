"""Outage log jobs: the weekly incident report, its column profile, weekly
totals per region and the log-quality check."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.text import double_text
from switchyard.functions.timefn import as_date, iso_week_year, minutes_between, ntz_literal
from switchyard.operators.tables import export_report, publish_version
from switchyard.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 3, 16)

# Severity levels of the outage log, and the fill colour (ARGB hex) the report
# gives the three highest; any other text, including other case or a trailing
# space, has no colour.
SEVERITY_COLOURS = {"Максимальное": "FFEE1111", "Высокое": "FF9200", "Среднее": "FFFF00"}
SEVERITY_LEVELS = ("Максимальное", "Высокое", "Среднее", "Низкое")

REPORT_COLUMNS = ("date", "week", "region", "comment", "event_start", "event_end",
                  "downtime", "duration", "appeals", "staff", "id", "severity",
                  "worst_sl", "worst_lcr", "notes", "actions", "colour")

# Display headers of the exported report, in report column order.
REPORT_LABELS = {
    "date": "День",
    "week": "Неделя",
    "region": "Регион",
    "comment": "Что случилось",
    "event_start": "Начало сбоя",
    "event_end": "Конец сбоя",
    "downtime": "Потеряно минут операторов",
    "duration": "Длительность, мин",
    "appeals": "Жалобы клиентов",
    "staff": "Операторов без работы",
    "id": "Номер записи",
    "severity": "Важность",
    "worst_sl": "Худший уровень сервиса",
    "worst_lcr": "Худшая доля потерь",
    "notes": "Примечания",
    "actions": "Принятые меры",
    "colour": "Цвет строки",
}

PROFILE_CAP = 33


def severity_colour(severity) -> F.Column:
    palette = F.create_map(*[x for k, v in SEVERITY_COLOURS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(palette, severity)


def with_outage_minutes(incidents: DataFrame) -> DataFrame:
    """Duration in fractional minutes (negative if the end is earlier, NULL
    while ongoing) and downtime = duration x affected staff."""
    duration = minutes_between(F.col("event_start"), F.col("event_end"))
    return (incidents.withColumn("duration", duration)
            .withColumn("downtime", F.col("duration") * F.col("staff")))


def report_rows(incidents: DataFrame, as_of, whole_end_day: bool = False) -> DataFrame:
    """Incidents started from (as_of - 8) 00:00 to (as_of - 1) 00:00 inclusive,
    so the last day counts only at midnight; ``whole_end_day`` keeps all of
    that day instead."""
    day = as_date(as_of)
    start = ntz_literal(day - dt.timedelta(days=8))
    if whole_end_day:
        window = (F.col("event_start") >= start) & (F.col("event_start") < ntz_literal(day))
    else:
        window = F.col("event_start").between(start, ntz_literal(day - dt.timedelta(days=1)))
    kept = with_outage_minutes(incidents.where(window))
    return kept.select(
        F.to_date("event_start").alias("date"),
        F.weekofyear("event_start").alias("week"),
        "region", "comment", "event_start", "event_end", "downtime", "duration", "appeals",
        "staff", "id", "severity", "worst_sl", "worst_lcr", "notes", "actions",
        severity_colour(F.col("severity")).alias("colour"))


def report_order() -> tuple:
    """Newest first, then by id."""
    return F.col("event_start").desc(), F.col("id").asc()


def incident_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                    whole_end_day: bool = False) -> DataFrame:
    """Weekly outage report, newest first."""
    return (report_rows(read_table(spark, root, "incidents"), as_of, whole_end_day)
            .orderBy(*report_order()))


def export_incident_report(spark: SparkSession, root: str, path: str,
                           as_of=DEFAULT_AS_OF) -> None:
    """Write the ordered report as CSV under its display headers."""
    export_report(report_rows(read_table(spark, root, "incidents"), as_of), path,
                  REPORT_LABELS, report_order())


def column_widths(df: DataFrame, cap: int = PROFILE_CAP) -> DataFrame:
    """Display width per column: the longest text among the header and the
    values as text (NULL as empty), in code points, capped.  One pass
    computes every column's maximum; ``stack`` turns it into rows."""
    texts = [double_text(F.col(c)) if kind == "double" else F.col(c).cast("string") for c, kind in df.dtypes]
    maxes = df.agg(*[F.max(F.char_length(F.coalesce(text, F.lit("")))).alias(f"w{i}") for i, text in enumerate(texts)])
    pairs = ", ".join(f"'{c}', w{i}" for i, c in enumerate(df.columns))
    stacked = maxes.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (column, longest)")
    return stacked.select(
        "column",
        F.least(F.lit(cap), F.greatest(F.char_length("column"),
                                       F.coalesce(F.col("longest"), F.lit(0))))
        .cast("int").alias("width"))


def incident_report_profile(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return column_widths(report_rows(read_table(spark, root, "incidents"), as_of))


def incident_weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Outage totals per region and ISO week over the whole log."""
    rows = with_outage_minutes(read_table(spark, root, "incidents"))
    return rows.groupBy(
        "region", iso_week_year(F.col("event_start")).alias("iso_year"),
        F.weekofyear("event_start").alias("iso_week")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("event_end").isNull()).alias("open_incidents"),
        F.sum("downtime").alias("downtime_min"),
        F.max("duration").alias("max_duration_min"),
        F.sum("appeals").cast("bigint").alias("appeals"))


def quality_reasons(incidents: DataFrame) -> DataFrame:
    reasons = F.array_compact(F.array(
        F.when(F.col("event_end").isNull(), F.lit("no_end")),
        F.when(F.col("event_end") < F.col("event_start"), F.lit("end_before_start")),
        F.when(F.col("staff").isNull(), F.lit("no_staff")),
        F.when(~F.coalesce(F.col("severity").isin(list(SEVERITY_LEVELS)), F.lit(False)),
               F.lit("unknown_severity"))))
    return incidents.withColumn("reasons", reasons)


def incident_quality(spark: SparkSession, root: str) -> DataFrame:
    """One row per incident and failed check."""
    checked = quality_reasons(read_table(spark, root, "incidents"))
    return checked.select("id", F.explode("reasons").alias("reason"))


def quarantine_incidents(spark: SparkSession, root: str, path: str, version: int | None = None) -> None:
    """Publish incidents failing a check, with their reasons, as a new version
    of ``path``; a replay that names its ``version`` again adds nothing."""
    checked = quality_reasons(read_table(spark, root, "incidents"))
    publish_version(checked.where(F.size("reasons") > 0), path, version)


INCIDENT_REPORT_SQL = """
SELECT CAST(event_start AS DATE) AS date, CAST(weekofyear(event_start) AS INTEGER) AS week,
  region, comment, event_start, event_end,
  (epoch_us(event_end) - epoch_us(event_start)) / 60000000.0 * staff AS downtime,
  (epoch_us(event_end) - epoch_us(event_start)) / 60000000.0 AS duration,
  appeals, staff, id, severity, worst_sl, worst_lcr, notes, actions,
  CASE severity WHEN 'Максимальное' THEN 'FFEE1111' WHEN 'Высокое' THEN 'FF9200'
    WHEN 'Среднее' THEN 'FFFF00' END AS colour
FROM incidents
WHERE event_start BETWEEN TIMESTAMP '2026-03-08 00:00:00' AND TIMESTAMP '2026-03-15 00:00:00'
ORDER BY event_start DESC, id
"""

INCIDENT_REPORT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST(least(33, greatest(length('{c}'), "
    f"COALESCE(max(length(COALESCE(CAST({c} AS VARCHAR), ''))), 0))) AS INTEGER) AS width "
    f"FROM ({INCIDENT_REPORT_SQL.replace('ORDER BY event_start DESC, id', '')})"
    for c in REPORT_COLUMNS)

INCIDENT_WEEKLY_SUMMARY_SQL = """
WITH r AS (SELECT *, (epoch_us(event_end) - epoch_us(event_start)) / 60000000.0 AS duration
           FROM incidents)
SELECT region, CAST(isoyear(event_start) AS INTEGER) AS iso_year,
  CAST(weekofyear(event_start) AS INTEGER) AS iso_week,
  COUNT(*) AS incidents, COUNT(*) FILTER (WHERE event_end IS NULL) AS open_incidents,
  SUM(duration * staff) AS downtime_min, MAX(duration) AS max_duration_min,
  CAST(SUM(appeals) AS BIGINT) AS appeals
FROM r GROUP BY ALL
"""

INCIDENT_QUALITY_SQL = """
SELECT id, 'no_end' AS reason FROM incidents WHERE event_end IS NULL
UNION ALL SELECT id, 'end_before_start' FROM incidents WHERE event_end < event_start
UNION ALL SELECT id, 'no_staff' FROM incidents WHERE staff IS NULL
UNION ALL SELECT id, 'unknown_severity' FROM incidents
  WHERE severity IS NULL OR severity NOT IN ('Максимальное', 'Высокое', 'Среднее', 'Низкое')
"""
