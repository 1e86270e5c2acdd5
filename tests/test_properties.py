"""Properties checked against plain-Python versions on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from switchyard.functions.text import normalize_subject, tokenize
from switchyard.functions.timefn import expand_slots
from switchyard.plans import mail
from switchyard.sources.tables import SCHEMAS

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_slots(start, end, step):
    times = [start]
    cur = start
    while cur < end and step > 0:
        cur += step
        if cur > 86399:
            break
        times.append(cur)
    return times


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 86399), st.integers(0, 86399),
                          st.integers(0, 86399)), min_size=1, max_size=40))
def test_slots_match_a_loop(spark, rules):
    df = spark.createDataFrame(rules, "a int, b int, c int")
    got = [r[0] for r in df.select(expand_slots(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [py_slots(a, b, c) for a, b, c in rules]


WORDS = st.sampled_from(["FW: ", "RE:", "RE: ", "FW:", "Re: ", "отчёт", " ", ",", ".", "\n",
                         "с уважением", "С уважением", "_x000d_", "Report", "a"])


def py_tokens(body):
    text = body.lower().split("с уважением")[0].replace("_x000d_", "")
    return [t.replace("\n", "").replace(".", "").replace(",", "") for t in text.split(" ")]


def py_subject(s, passes):
    for _ in range(passes):
        for p in ("FW: ", "FW:", "RE: ", "RE:"):
            s = s.replace(p, "")
    return s


@SETTINGS
@given(st.lists(st.lists(WORDS, max_size=12).map("".join), min_size=1, max_size=30))
def test_text_helpers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(tokenize(F.col("t")), normalize_subject(F.col("t"), 2)).collect()
    assert [r[0] for r in rows] == [py_tokens(t) for t in texts]
    assert [r[1] for r in rows] == [py_subject(t, 2) for t in texts]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a@corp.example", "b@ops.example.net", None,
                                           "monitoring@ops.example.net", "c@corp.example.evil"]),
                          st.sampled_from(["servicedesk@cc-partner.example", None, "x@y"]),
                          st.lists(st.sampled_from(["report", "urgent", "ok", "RE: x"]),
                                   max_size=20).map(" ".join)),
                min_size=1, max_size=25))
def test_triage_gives_one_outcome_per_mail_whatever_the_partitioning(spark, tmp_path, rows):
    # Made-up mail: senders, recipients and bodies drawn from small pools.
    mails = [(i, "Inbox", "SMTP", s or "none", None, to, "subject", body,
              dt.datetime(2026, 1, 1), []) for i, (s, to, body) in enumerate(rows)]
    m = spark.createDataFrame(mails, SCHEMAS["mail"])
    m = m.withColumn("sender_address", F.when(F.col("sender_address") == "none", None)
                     .otherwise(F.col("sender_address")))
    lex = spark.createDataFrame([(1, "report", 5), (2, "urgent", 7)], SCHEMAS["lexicon"])
    snaps = spark.createDataFrame([], SCHEMAS["issue_snapshots"])
    one = mail.triage_from(m.coalesce(1), lex, snaps).collect()
    many = mail.triage_from(m.repartition(7), lex, snaps).collect()
    assert len(one) == len(rows) == len({r["mail_id"] for r in one})
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


RULES = st.lists(st.tuples(st.integers(0, 86399), st.integers(0, 86399),
                           st.sampled_from([0, 60, 900, 1800, 3600, 5400])),
                 min_size=1, max_size=3)
RUNS = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 2 * 86400 - 1),
                          st.integers(0, 999_999)), max_size=25)


@SETTINGS
@given(RULES, RUNS)
def test_due_tasks_match_a_brute_force(spark, rules, runs_spec):
    from switchyard.operators.schedule import Rule, rules_frame
    from switchyard.plans.runs import due_tasks_from

    day0 = dt.datetime(2026, 1, 5)
    rule_objs = [Rule(f"t{i}", "daily", a, b, c) for i, (a, b, c) in enumerate(rules)]
    log_rows = [(day0 + dt.timedelta(seconds=sec, microseconds=us), f"t{task}", "w", "Done",
                 None, "s", None, None) for task, sec, us in runs_spec]
    log = spark.createDataFrame(log_rows, SCHEMAS["run_log"])
    first, last = day0, day0 + dt.timedelta(hours=47)
    got = {(r["instant"], r["task"]): r["slots_due"]
           for r in due_tasks_from(log, rules_frame(spark, rule_objs), first, last).collect()}
    want = {}
    for h in range(48):
        t = first + dt.timedelta(hours=h)
        t_s = t.hour * 3600
        for r in rule_objs:
            prior = [ts for ts, task, *_ in log_rows
                     if task == r.task and ts.date() == t.date() and ts <= t]
            last_s = None
            if prior:
                lr = max(prior)
                last_s = lr.hour * 3600 + lr.minute * 60 + lr.second
            n = sum(1 for s in py_slots(r.start_s, r.end_s, r.step_s)
                    if s <= t_s and (last_s is None or s > last_s))
            if n:
                want[(t, r.task)] = n
    assert got == want


@SETTINGS
@given(RULES, RUNS)
def test_missed_slots_match_a_brute_force(spark, rules, runs_spec):
    from switchyard.operators.schedule import Rule, rules_frame
    from switchyard.plans.runs import missed_slots_from

    day0 = dt.datetime(2026, 1, 5)
    rule_objs = [Rule(f"t{i}", "daily", a, b, c) for i, (a, b, c) in enumerate(rules)]
    log_rows = [(day0 + dt.timedelta(seconds=sec, microseconds=us), f"t{task}", "w", "Error",
                 None, "s", None, None) for task, sec, us in runs_spec]
    log = spark.createDataFrame(log_rows, SCHEMAS["run_log"])
    got = {(r["task"], r["date"], r["slot_s"]) for r in
           missed_slots_from(log, rules_frame(spark, rule_objs), day0.date(),
                             day0.date() + dt.timedelta(days=1)).collect()}
    want = set()
    for d in range(2):
        day = day0 + dt.timedelta(days=d)
        for r in rule_objs:
            slots = py_slots(r.start_s, r.end_s, r.step_s)
            for i, s in enumerate(slots):
                lo = day + dt.timedelta(seconds=s)
                hi = day + dt.timedelta(seconds=slots[i + 1] if i + 1 < len(slots) else 86400)
                if not any(task == r.task and lo <= ts < hi for ts, task, *_ in log_rows):
                    want.add((r.task, day.date(), s))
    assert got == want
