"""Scheduler checks at any spacing, and the request loop with its stored log."""

import datetime as dt
from itertools import count, takewhile

import pytest
from pyspark.sql import functions as F

from switchyard.operators.schedule import DEFAULT_RULES, Rule, hms, rules_frame
from switchyard.plans import cycle, runs

D = dt.datetime


def log_of(spark, *rows):
    return spark.createDataFrame(list(rows), "ts timestamp_ntz, task string")


def test_a_quarter_past_slot_is_due_at_half_past(spark):
    rules = rules_frame(spark, [Rule("report", "daily", hms(10, 15), hms(10, 15))])
    log = log_of(spark, (D(2026, 1, 2, 10, 20), "report"))
    due = runs.due_tasks_from(log, rules, D(2026, 1, 1, 10), D(2026, 1, 2, 11), every_s=1800)
    assert {r.instant for r in due.collect()} == {D(2026, 1, 1, 10, 30) + dt.timedelta(minutes=30 * i) for i in range(27)}


def slots(rule):
    times = [rule.start_s]
    if rule.step_s and rule.start_s < rule.end_s:
        for s in takewhile(lambda s: s < 86400, count(rule.start_s + rule.step_s, rule.step_s)):
            if times[-1] >= rule.end_s:
                break
            times.append(s)
    return times


def replayed(log, rules, first, last, every):
    """Look at every check in turn; each start is a run for the checks that follow."""
    out, t, log = set(), first, list(log)
    while t <= last:
        midnight, starts = t.replace(hour=0, minute=0, second=0), []
        for rule in rules:
            ran = [int((ts - midnight).total_seconds()) for ts, task in log if task == rule.task and midnight <= ts <= t]
            due = [s for s in slots(rule) if max(ran, default=-1) < s <= (t - midnight).total_seconds()]
            if due:
                out.add((t, rule.task, len(due), due[0]))
                starts.append((t, rule.task))
        log += starts
        t += every
    return out


@pytest.mark.parametrize("minutes", [7, 45, 90])
def test_started_tasks_equal_a_loop(spark, minutes):
    import random

    rng = random.Random(minutes)
    rules = [Rule(f"t{i}", "daily", a := rng.randrange(86400), rng.randrange(a // 2, 86400), rng.choice([0, 300, 4000, 50000])) for i in range(5)]
    first, last = D(2026, 1, 30, 3, 10), D(2026, 2, 1, 22)
    log = [(first + dt.timedelta(seconds=rng.random() * 250_000 - 9000), f"t{rng.randrange(6)}") for _ in range(60)]
    frame = rules_frame(spark, rules)
    every = dt.timedelta(minutes=minutes)
    found = runs.due_tasks_from(log_of(spark, *log), frame, first, last, 60 * minutes, started=True)
    got = {tuple(r) for r in found.collect()}
    assert got == replayed(log, rules, first, last, every)
    again = log_of(spark, *log, *[(t, task) for t, task, _, _ in got])
    assert runs.due_tasks_from(again, frame, first, last, 60 * minutes, started=True).isEmpty()


def test_requests_run_once(spark, data_dir, tmp_root):
    root, calls = f"{data_dir}/odd", spark.sparkContext.accumulator(0)

    def ran(params, customer):
        calls.add(1)

    def failing(params, customer):
        raise RuntimeError("made up")

    span = {"first": D(2026, 1, 5), "last": D(2026, 1, 12)}
    cycle.work_off_requests(spark, root, f"{tmp_root}/log", {"acknowledge": ran, "run_export": failing, "send_report": ran}, **span)
    log = cycle.request_log(spark, f"{tmp_root}/log").collect()
    failed = [r for r in log if r.status == "Error"]
    assert len(log) == calls.value + len(failed) == len({r.request_id for r in log})
    assert failed and all(r.origin == "mail" and "made up" in r.error for r in failed)
    before = calls.value
    # The same days again run nothing; a longer span runs what is new.
    cycle.work_off_requests(spark, root, f"{tmp_root}/log", {"acknowledge": ran}, **span)
    assert calls.value == before and cycle.request_log(spark, f"{tmp_root}/log").count() == len(log)
    cycle.work_off_requests(spark, root, f"{tmp_root}/log", {"acknowledge": ran}, D(2026, 1, 5), D(2026, 1, 13))
    later = cycle.request_log(spark, f"{tmp_root}/log").where(F.col("ts") > F.lit("2026-01-12").cast("timestamp_ntz"))
    assert later.count() == cycle.request_log(spark, f"{tmp_root}/log").count() - len(log) > 0


def test_a_logged_task_is_no_longer_due(spark, data_dir, tmp_root):
    cycle.work_off_requests(spark, f"{data_dir}/odd", f"{tmp_root}/log", first=D(2026, 1, 5), last=D(2026, 1, 6))
    done = cycle.request_log(spark, f"{tmp_root}/log").where("origin = 'due'")
    due = runs.due_tasks_from(done, rules_frame(spark, DEFAULT_RULES), D(2026, 1, 5, 12), D(2026, 1, 5, 12))
    assert done.count() > 0 and due.isEmpty()
