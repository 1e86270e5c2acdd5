"""Run-log jobs: last runs, success rates, error signatures, alerts, and the
schedule audits (which tasks were due at each instant, which slots were missed).

The schedule audits never loop over instants or tasks on the driver: rules
become a small table, instants and slots are generated with ``sequence`` and
``explode``, and run times meet instants through one window per task and
day over pre-aggregated runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.functions.arith import ratio_or_null
from switchyard.functions.text import last_nonblank_line
from switchyard.functions.timefn import check_of, micros_of_day, ntz_literal, seconds_of_day, slots_at_or_before
from switchyard.operators.schedule import DEFAULT_RULES, calendar_gate, rules_frame
from switchyard.operators.tables import outbox_write
from switchyard.sources.tables import read_table

PERIOD_START = dt.date(2026, 1, 1)
PERIOD_END = dt.date(2026, 3, 31)
# The scheduler looks every quarter hour over the period.
FIRST_CHECK, LAST_CHECK, CHECK_EVERY_S = dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 31, 23, 45), 900


def last_run_per_day(spark: SparkSession, root: str) -> DataFrame:
    runs = read_table(spark, root, "run_log")
    return runs.groupBy("task", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("runs"), F.max("ts").alias("last_ts"))


def task_success_rate(spark: SparkSession, root: str) -> DataFrame:
    runs = read_table(spark, root, "run_log")
    agg = runs.groupBy("task", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "Done").alias("done"),
        F.count_if(F.col("status") == "Error").alias("errors"))
    return agg.select("task", "date", "runs", "done", "errors",
                      (F.col("runs") - F.col("done") - F.col("errors")).alias("other"),
                      ratio_or_null(F.col("errors"), F.col("runs")).alias("error_rate"))


def run_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs per task and error signature (the last non-blank line of
    the error text, for a trace its exception line)."""
    runs = read_table(spark, root, "run_log")
    failed = runs.where((F.col("status") == "Error") & F.col("error").isNotNull())
    return (failed.withColumn("signature", last_nonblank_line(F.col("error")))
            .groupBy("task", "signature").agg(
                F.count(F.lit(1)).alias("failures"), F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts")))


def alerts_from(runs: DataFrame) -> DataFrame:
    """Chat alerts for runs that asked to be pushed."""
    message = (F.when(F.col("status") == "Done", F.concat(F.col("task"), F.lit(" done")))
               .when(F.col("status") == "Error",
                     F.concat(F.col("task"), F.lit(" error: "),
                              F.coalesce(F.col("error"), F.lit("None")))))
    return (runs.where(F.coalesce(F.col("push_it"), F.lit(False))
                       & F.col("status").isin("Done", "Error"))
            .select("ts", "task", message.alias("message")))


def run_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts_from(read_table(spark, root, "run_log"))


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Outbox rows for the chat channel, keyed by run time, task, text and the
    number among equal alerts, so repeated runs each send one."""
    equal = Window.partitionBy("ts", "task", "message").orderBy("ts")
    return alerts.withColumn("copy", F.row_number().over(equal)).select(
        F.lit("chat").alias("channel"), F.lit(None).cast("string").alias("recipient"),
        F.lit(None).cast("string").alias("cc"), F.lit(None).cast("string").alias("subject"),
        F.col("message").alias("body"), F.array().cast("array<string>").alias("attachments"),
        F.concat_ws("|", F.col("ts").cast("string"), "task", "message", F.col("copy").cast("string")).alias("source_key"))


def publish_run_alerts(alerts: DataFrame, outbox_path: str) -> None:
    """Append alerts to the outbox; a replayed log adds none twice."""
    outbox_write(alert_messages(alerts), outbox_path, key_col="source_key")


def due_tasks_from(runs: DataFrame, rules_df: DataFrame, first: dt.datetime, last: dt.datetime,
                   every_s: int = 3600, substring_days: bool = False, started: bool = False) -> DataFrame:
    """Tasks due at each check, every ``every_s`` seconds from ``first`` to ``last``.

    Due when the rule fires on the check's date and a slot ``s`` of that
    date has ``last_run < s <= instant``, where ``last_run`` is the task's
    latest run that date up to the check, cut to whole seconds.  ``first_slot_s`` is the
    earliest such slot.

    With ``started`` a due task starts at once and that start counts as a run
    later on.  After a check no slot up to it is left, so only
    slots since the day's previous check can be due.
    """
    checks = (rules_df
              .select("*", F.posexplode(F.sequence(ntz_literal(first), ntz_literal(last),
                                                   F.make_dt_interval(secs=F.lit(every_s)))).alias("check", "instant"))
              .withColumn("date", F.to_date("instant"))
              .where(calendar_gate(F.col("date"), substring_days))
              .withColumn("kind", F.lit(1)))
    # A run counts from the first check at or after it: one row per task, day and check.
    seen = (runs.join(rules_df.select("task").distinct(), "task", "left_semi")
            .withColumn("date", F.to_date("ts"))
            .withColumn("check", check_of(F.col("ts"), first, every_s))
            .groupBy("task", "date", "check").agg(F.max("ts").alias("run_ts"))
            .withColumn("kind", F.lit(0)))
    upto = (Window.partitionBy("task", "date").orderBy("check", "kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = (checks.unionByName(seen, allowMissingColumns=True)
              .withColumn("last_run", F.max("run_ts").over(upto)).where(F.col("kind") == 1))

    def slots_until(second):
        return slots_at_or_before(second, F.col("start_s"), F.col("step_s"), F.col("n_slots"))

    now = seconds_of_day(F.col("instant"))
    handled = F.when(F.col("last_run").isNull(), F.lit(0)).otherwise(slots_until(seconds_of_day(F.col("last_run"))))
    if started:
        again = (F.col("check") > 0) & (now >= every_s)
        handled = F.greatest(handled, F.when(again, slots_until(now - every_s)).otherwise(F.lit(0)))
    return (merged.select("instant", "task", (slots_until(now) - handled).cast("int").alias("slots_due"),
                          (F.col("start_s") + handled * F.col("step_s")).cast("int").alias("first_slot_s"))
            .where(F.col("slots_due") > 0))


def due_tasks(spark: SparkSession, root: str, rules=DEFAULT_RULES,
              first: dt.datetime = dt.datetime(2026, 1, 1, 0),
              last: dt.datetime = dt.datetime(2026, 3, 31, 23), every_s: int = 3600,
              successes_only: bool = False) -> DataFrame:
    """Audit of the run log at every full hour (or every ``every_s`` seconds):
    which tasks were due.

    Every run counts as the last run, whatever its outcome; with
    ``successes_only`` only ``Done`` runs do, so a failed slot stays due and
    is retried."""
    log = read_table(spark, root, "run_log")
    if successes_only:
        log = log.where(F.col("status") == "Done")
    return due_tasks_from(log, rules_frame(spark, rules), first, last, every_s).drop("first_slot_s")


def scheduler_replay(spark: SparkSession, root: str, rules=DEFAULT_RULES, first: dt.datetime = FIRST_CHECK,
                     last: dt.datetime = LAST_CHECK, every_s: int = CHECK_EVERY_S) -> DataFrame:
    """What the scheduler would have started, had it looked every quarter hour."""
    due = due_tasks_from(read_table(spark, root, "run_log"), rules_frame(spark, rules), first, last, every_s, started=True)
    return due.select(F.col("instant").alias("started_at"), "task", "slots_due", "first_slot_s")


def missed_slots_from(runs: DataFrame, rules_df: DataFrame, first: dt.date,
                      last: dt.date) -> DataFrame:
    """Slots with no run from the slot up to the next slot (the last slot:
    up to midnight), per task and firing day."""
    slots = (rules_df
             .withColumn("date", F.explode(F.sequence(F.lit(first), F.lit(last))))
             .where(calendar_gate(F.col("date")))
             .withColumn("k", F.explode(F.sequence(F.lit(0), F.col("n_slots") - 1)))
             .select("task", "date", "k",
                     (F.col("start_s") + F.col("k") * F.col("step_s")).cast("int").alias("slot_s")))
    params = rules_df.select("task", "start_s", "step_s", "n_slots")
    us = micros_of_day(F.col("ts"))
    start_us = F.col("start_s").cast("long") * 1_000_000
    k = F.when(us < start_us, F.lit(None)).when(F.col("step_s") <= 0, F.lit(0)).otherwise(
        F.least(F.floor((us - start_us) / (F.col("step_s").cast("long") * 1_000_000)),
                F.col("n_slots") - 1))
    covered = (runs.select("task", "ts").join(params, "task")
               .select("task", F.to_date("ts").alias("date"), k.cast("int").alias("k"))
               .where(F.col("k").isNotNull()).distinct())
    return slots.join(covered, ["task", "date", "k"], "left_anti").select("task", "date", "slot_s")


def missed_slots(spark: SparkSession, root: str, rules=DEFAULT_RULES,
                 first: dt.date = PERIOD_START, last: dt.date = PERIOD_END) -> DataFrame:
    return missed_slots_from(read_table(spark, root, "run_log"), rules_frame(spark, rules),
                             first, last)


LAST_RUN_PER_DAY_SQL = """
SELECT task, CAST(ts AS DATE) AS date, COUNT(*) AS runs, MAX(ts) AS last_ts
FROM run_log GROUP BY ALL
"""

TASK_SUCCESS_RATE_SQL = """
SELECT task, CAST(ts AS DATE) AS date, COUNT(*) AS runs,
  COUNT(*) FILTER (WHERE status = 'Done') AS done,
  COUNT(*) FILTER (WHERE status = 'Error') AS errors,
  COUNT(*) FILTER (WHERE status IS NULL OR status NOT IN ('Done', 'Error')) AS other,
  COUNT(*) FILTER (WHERE status = 'Error') / COUNT(*) AS error_rate
FROM run_log GROUP BY ALL
"""

RUN_ERROR_SUMMARY_SQL = """
WITH e AS (SELECT task, ts,
  trim(list_filter(string_split(error, chr(10)), lambda l: trim(l) <> '')[-1]) AS signature
  FROM run_log WHERE status = 'Error' AND error IS NOT NULL)
SELECT task, signature, COUNT(*) AS failures, MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM e GROUP BY ALL
"""

LAST_SUCCESS_SQL = """
SELECT task, CAST(ts AS DATE) AS date, MAX(ts) AS last_success
FROM run_log WHERE status = 'Done' GROUP BY ALL
"""

RUN_ALERTS_SQL = """
SELECT ts, task, CASE status WHEN 'Done' THEN task || ' done'
  ELSE task || ' error: ' || COALESCE(error, 'None') END AS message
FROM run_log WHERE push_it AND status IN ('Done', 'Error')
"""

_RULES_SQL = """rules(task, period, weekdays, dom, start_s, end_s, step_s) AS (VALUES
  ('mail_triage', 'daily', []::VARCHAR[], []::INTEGER[], 1, 86115, 300),
  ('daily_sla_report', 'daily', []::VARCHAR[], []::INTEGER[], 32400, 32400, 0),
  ('hourly_load_report', 'daily', []::VARCHAR[], []::INTEGER[], 28800, 72000, 3600),
  ('weekly_outage_report', 'weekly', ['Monday'], []::INTEGER[], 36000, 36000, 0),
  ('monthly_kpi_pack', 'monthly', []::VARCHAR[], [1, 15], 28800, 28800, 0)),
slots AS (
  SELECT task, UNNEST(CASE WHEN step_s = 0 OR start_s >= end_s THEN [start_s]
    ELSE list_filter(generate_series(start_s, 86399, step_s), lambda s: s = start_s OR s - step_s < end_s)
    END) AS s FROM rules)"""

_GATE_SQL = """(r.period = 'daily' OR (r.period = 'weekly' AND list_contains(r.weekdays, dayname({d})))
   OR (r.period = 'monthly' AND list_contains(r.dom, CAST(day({d}) AS INTEGER))))"""

DUE_TASKS_SQL = f"""
WITH {_RULES_SQL},
inst AS (SELECT UNNEST(generate_series(TIMESTAMP '2026-01-01 00:00:00',
                                       TIMESTAMP '2026-03-31 23:00:00', INTERVAL 1 HOUR)) AS t),
x AS (SELECT i.t, r.task,
        (SELECT date_trunc('second', MAX(l.ts)) FROM run_log l WHERE l.task = r.task
           AND CAST(l.ts AS DATE) = CAST(i.t AS DATE) AND l.ts <= i.t) AS last_run
      FROM inst i, rules r WHERE {_GATE_SQL.format(d='i.t')}),
c AS (SELECT x.t AS instant, x.task, CAST(COUNT(*) AS INTEGER) AS slots_due
      FROM x JOIN slots s ON s.task = x.task
      WHERE s.s <= hour(x.t) * 3600
        AND (x.last_run IS NULL OR s.s > epoch(x.last_run) - epoch(CAST(CAST(x.last_run AS DATE) AS TIMESTAMP)))
      GROUP BY ALL)
SELECT instant, task, slots_due FROM c
"""

SCHEDULER_REPLAY_SQL = f"""
WITH RECURSIVE {_RULES_SQL},
-- One check after the other: a start is the last run for the checks that follow.
c AS (SELECT r.task, d.d, k.k * 900 AS t FROM rules r,
    (SELECT CAST(UNNEST(generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS d) d,
    (SELECT UNNEST(generate_series(0, 95)) AS k) k WHERE {_GATE_SQL.format(d='d.d')}),
l AS (SELECT c.task, c.d, c.t, (SELECT MAX(floor(epoch(x.ts - CAST(c.d AS TIMESTAMP)))) FROM run_log x
    WHERE x.task = c.task AND CAST(x.ts AS DATE) = c.d AND x.ts <= CAST(c.d AS TIMESTAMP) + to_seconds(c.t)) AS logged FROM c),
s AS (SELECT task, d, t, slots, CASE WHEN len(slots) > 0 THEN t END AS started FROM (
    SELECT l.*, (SELECT COALESCE(list(s ORDER BY s), []) FROM slots WHERE slots.task = l.task AND s <= l.t AND s > COALESCE(l.logged, -1)) AS slots
    FROM l WHERE t = 0)
  UNION ALL
  SELECT task, d, t, slots, CASE WHEN len(slots) > 0 THEN t ELSE started END FROM (
    SELECT l.task, l.d, l.t, p.started, (SELECT COALESCE(list(s ORDER BY s), []) FROM slots WHERE slots.task = l.task AND s <= l.t
        AND s > greatest(COALESCE(l.logged, -1), COALESCE(p.started, -1))) AS slots
    FROM s p JOIN l ON l.task = p.task AND l.d = p.d AND l.t = p.t + 900))
SELECT CAST(d AS TIMESTAMP) + to_seconds(t) AS started_at, task, CAST(len(slots) AS INTEGER) AS slots_due,
  CAST(slots[1] AS INTEGER) AS first_slot_s
FROM s WHERE len(slots) > 0
"""

MISSED_SLOTS_SQL = f"""
WITH {_RULES_SQL},
days AS (SELECT CAST(UNNEST(generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS d),
ds AS (SELECT r.task, days.d, s.s, LEAD(s.s) OVER (PARTITION BY r.task, days.d ORDER BY s.s) AS nxt
       FROM days, rules r JOIN slots s ON s.task = r.task WHERE {_GATE_SQL.format(d='days.d')})
SELECT task, d AS date, CAST(s AS INTEGER) AS slot_s FROM ds
WHERE NOT EXISTS (SELECT 1 FROM run_log l WHERE l.task = ds.task
  AND l.ts >= CAST(ds.d AS TIMESTAMP) + to_seconds(ds.s)
  AND l.ts < CAST(ds.d AS TIMESTAMP) + to_seconds(COALESCE(ds.nxt, 86400)))
"""
