"""Hand-derived edge cases, each on rows the test builds."""

import datetime as dt

from pyspark.sql import functions as F

from switchyard.functions.text import comment_digest, normalize_subject, strip_markup, tokenize
from switchyard.functions.timefn import expand_slots, minutes_between
from switchyard.operators.schedule import Rule, calendar_gate, rules_frame
from switchyard.operators.tables import replace_scope, replace_window, upsert_by_key
from switchyard.plans import chat, incidents, mail, runs, tickets, workforce
from switchyard.sources.tables import SCHEMAS, table_path

D = dt.datetime


def write(spark, root, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(table_path(root, name))


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_normalize_subject(spark):
    got = one_col(spark, ["RE: FW: Report", "Re: Report", "SCORE: 5", None], normalize_subject)
    assert got == ["Report", "Re: Report", "SCO5", None]


def test_tokenize_keeps_empty_tokens_and_cuts_sign_off(spark):
    got = one_col(spark, ["Need, a\nreport. С уважением X", ""], tokenize)
    assert got == [["need", "areport", ""], [""]]


def test_strip_markup(spark):
    assert one_col(spark, ["!a.png!", "[^a.png]", "see !a.png!"], strip_markup) == \
        ["a.png", "a.png", "see a.png"]


def test_repeated_token_counts_and_last_lexicon_row_wins(spark, tmp_root):
    # Made-up mail and word weights for the test.
    write(spark, tmp_root, "mail", [
        (1, "Inbox", "SMTP", "a@corp.example", None, "servicedesk@cc-partner.example",
         "Need report", "report report", D(2026, 1, 5, 10), []),
        (2, "Inbox", "SMTP", "a@corp.example", None, "servicedesk@cc-partner.example",
         "Other", None, D(2026, 1, 5, 11), None)])
    write(spark, tmp_root, "lexicon", [(1, "report", 1), (2, "report", 6)])
    write(spark, tmp_root, "issue_snapshots", [])
    rows = {r["mail_id"]: r for r in mail.mail_triage(spark, tmp_root).collect()}
    assert rows[1]["score"] == 12 and rows[1]["outcome"] == "new_ticket"
    assert rows[2]["score"] == 0 and rows[2]["outcome"] == "low_score"


def test_allowlist_is_a_case_sensitive_substring(spark, tmp_root):
    # Made-up senders: a look-alike domain and an upper-case one.
    base = ("Inbox", "SMTP")
    write(spark, tmp_root, "mail", [
        (1, *base, "a@example.com.test", None, "desk@x", "s", "b", D(2026, 1, 1), []),
        (2, *base, "a@EXAMPLE.COM", None, "desk@x", "s", "b", D(2026, 1, 1), [])])
    write(spark, tmp_root, "lexicon", [])
    write(spark, tmp_root, "issue_snapshots", [])
    out = mail.mail_triage(spark, tmp_root, allow=("@example.com",), mailbox="desk@x", ignored=())
    got = {r["mail_id"]: r["outcome"] for r in out.collect()}
    assert got[1] != "untrusted" and got[2] == "untrusted"


def _snapshot(key, fetched, status, summary="Same", resolution=None, comments=(), files=(),
              reporter="c@corp.example"):
    fields = ({"name": "Задача"}, {"name": status, "description": "d"}, summary, "text",
              "2026-01-01T10:00:00.000+0300", resolution, None, reporter)
    return (key, fetched, fields, [(i, a, b) for i, (a, b) in enumerate(comments)],
            [(f, 1, "image/png") for f in files])


def test_reply_threads_into_closed_but_not_done_ticket(spark, tmp_root):
    write(spark, tmp_root, "lexicon", [])
    mail_row = (1, "Inbox", "SMTP", "a@corp.example", None, "servicedesk@cc-partner.example",
                "RE: Same", "body", D(2026, 1, 5), [])
    write(spark, tmp_root, "mail", [mail_row])
    write(spark, tmp_root, "issue_snapshots", [_snapshot("SD-7", D(2026, 1, 2), "Закрыто")])
    first = mail.mail_triage(spark, tmp_root).collect()[0]
    assert (first["outcome"], first["ticket_key"]) == ("comment", "SD-7")
    write(spark, tmp_root, "issue_snapshots", [_snapshot("SD-7", D(2026, 1, 2), "Done")])
    assert mail.mail_triage(spark, tmp_root).collect()[0]["outcome"] != "comment"


def test_comment_digest_keeps_tagged_comments(spark):
    df = spark.createDataFrame([([("ann", "#S hi"), ("bob", "note"), (None, "#S x")],)],
                               "c array<struct<author:string,body:string>>")
    assert df.select(comment_digest(F.col("c"))).first()[0] == "ann: #S hi\nNone: #S x\n"


def test_sync_ignores_status_alone_and_tells_null_from_empty(spark, tmp_root):
    write(spark, tmp_root, "issue_snapshots", [
        _snapshot("SD-1", D(2026, 1, 1), "Открыт"), _snapshot("SD-1", D(2026, 1, 2), "В работе"),
        _snapshot("SD-2", D(2026, 1, 1), "Открыт"),
        _snapshot("SD-2", D(2026, 1, 2), "Открыт", comments=[("ann", "#S hi")])])
    assert [r["id"] for r in tickets.ticket_sync(spark, tmp_root).collect()] == ["SD-2"]


def test_referenced_attachment_needs_the_whole_body(spark, tmp_root):
    write(spark, tmp_root, "issue_snapshots", [
        _snapshot("SD-1", D(2026, 1, 1), "Открыт", comments=[("a", "!a.png!")], files=["a.png"]),
        _snapshot("SD-2", D(2026, 1, 1), "Открыт", comments=[("a", "see !a.png!")],
                  files=["a.png"])])
    got = [tuple(r) for r in tickets.referenced_attachments(spark, tmp_root).collect()]
    assert got == [("SD-1", "a.png")]


def test_slots(spark):
    df = spark.createDataFrame([(1, 86115, 300), (36000, 39000, 1800), (36000, 36000, 0),
                                (82800, 86000, 7200), (50000, 40000, 60)], "a int, b int, c int")
    got = [r[0] for r in df.select(expand_slots(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert len(got[0]) == 288 and got[0][-1] == 86101
    assert got[1] == [36000, 37800, 39600]
    assert got[2] == [36000] and got[3] == [82800] and got[4] == [50000]


def test_month_days_are_members_not_substrings(spark):
    rules = rules_frame(spark, [Rule("t", "monthly", 0, 0, days_of_month=(19, 20, 21))])
    day = F.lit(dt.date(2026, 1, 2))
    row = rules.select(calendar_gate(day).alias("now"),
                       calendar_gate(day, substring_days=True).alias("legacy")).first()
    assert (row["now"], row["legacy"]) == (False, True)


def test_due_after_last_run_cut_to_seconds(spark):
    rules = rules_frame(spark, [Rule("t", "daily", 5 * 3600, 6 * 3600, 3600)])
    log = spark.createDataFrame([(D(2026, 1, 1, 5, 0, 0, 900000), "t", "w", "Done", None, "s",
                                  None, None)], SCHEMAS["run_log"])
    got = runs.due_tasks_from(log, rules, D(2026, 1, 1, 4), D(2026, 1, 1, 7)).collect()
    due = {r["instant"].hour: r["slots_due"] for r in got}
    assert due == {5: 1, 6: 1, 7: 1}


def test_commands_ignore_case_but_not_spaces(spark):
    ups = spark.createDataFrame(
        [(1, 1, 4242000, "x", 9, D(2026, 1, 1), "DAILY"),
         (2, 2, 4242000, "x", 9, D(2026, 1, 1), "daily "),
         (3, 3, 4242000, "x", 9, D(2026, 1, 1), "помоги daily"),
         (4, 4, 5000500, "x", 9, D(2026, 1, 1), "Daily")],
        "update_id long, message_id long, user_id long, first_name string, chat_id long, "
        "sent_at timestamp_ntz, text string")
    got = {r["update_id"]: (r["kind"], r["task"])
           for r in chat.chat_replies_from(ups, catalogue=("Daily",)).collect()}
    assert got == {1: ("queued", "Daily"), 2: ("unknown", None), 3: ("help", None)}


def _star(spark, root, qs, wf, ss):
    write(spark, root, "queue_stats", qs)
    write(spark, root, "workload_forecast", wf)
    write(spark, root, "staff_schedule", ss)
    write(spark, root, "interval_bridge", [
        (20260316, i, 2, "Russian Standard Time", dt.date(2026, 3, 16), f"{i:02d}:00-{i:02d}:30",
         20260316, dt.date(2026, 3, 16), i, f"{i:02d}:00-{i:02d}:30") for i in (1, 2, 3)])
    write(spark, root, "queue_skills", [(10, "Skill", 100, 1, 5000, 701)])


def test_ratios_and_offered_sums(spark, tmp_root):
    _star(spark, tmp_root,
          [(20260316, 1, 100, 5, None, 1, 3, 2, 60, 10), (20260316, 1, 100, 2, 1, 0, 2, 2, 30, 5),
           (20260316, 3, 100, 1, 0, 0, 1, 1, 10, 1)],
          [(20260316, 1, 10, 3, 1.0, 100.0, 10.0), (20260316, 1, 10, 3, 3.0, 100.0, 10.0),
           (20260316, 2, 10, 3, 0.0, 0.0, 0.0)],
          [])
    k = {r["interval"]: r for r in workforce.queue_kpis(spark, tmp_root).collect()}
    assert k["01:00-01:30"]["offered"] == 3
    f = {r["interval"]: r for r in workforce.forecast_workload(spark, tmp_root).collect()}
    assert f["01:00-01:30"]["talk_per_call_s"] == 50.0
    assert f["02:00-02:30"]["talk_per_call_s"] == 0.0
    mart = {r["interval"]: r for r in workforce.workforce_mart(spark, tmp_root).collect()}
    assert set(mart) == {"01:00", "03:00"}
    assert mart["03:00"]["forecasted_calls"] is None and mart["01:00"]["forecasted_calls"] == 4.0


def test_replace_window_drops_later_rows_of_the_region(spark):
    target = spark.createDataFrame([(1, dt.date(2026, 3, 20), "old"), (2, dt.date(2026, 3, 20), "keep"),
                                    (1, dt.date(2026, 3, 1), "keep")], "r int, date date, v string")
    batch = spark.createDataFrame([(1, dt.date(2026, 3, 14), "new")], "r int, date date, v string")
    got = sorted(r["v"] for r in replace_window(target, batch, "r", "date",
                                                dt.date(2026, 3, 14)).collect())
    assert got == ["keep", "keep", "new"]


def test_replace_scope_uses_a_product_of_key_sets(spark):
    schema = "a string, b string, date timestamp_ntz, v int"
    target = spark.createDataFrame([("A", "y", D(2026, 1, 1), 1), ("C", "y", D(2026, 1, 1), 2)],
                                   schema)
    batch = spark.createDataFrame([("A", "x", D(2026, 1, 1), 3), ("B", "y", D(2026, 1, 1), 4)],
                                  schema)
    got = sorted(r["v"] for r in replace_scope(target, batch, ["a", "b"], "date").collect())
    assert got == [2, 3, 4]
    twice = replace_scope(replace_scope(target, batch, ["a", "b"], "date"), batch,
                          ["a", "b"], "date")
    assert sorted(r["v"] for r in twice.collect()) == [2, 3, 4]


def test_upsert_replaces_every_row_of_a_key(spark):
    t = spark.createDataFrame([("k", 1), ("k", 2), ("j", 3)], "id string, v int")
    c = spark.createDataFrame([("k", 9)], "id string, v int")
    assert sorted(tuple(r) for r in upsert_by_key(t, c, "id").collect()) == [("j", 3), ("k", 9)]


def test_outage_minutes_and_iso_week(spark):
    df = spark.createDataFrame([(D(2026, 1, 1, 10), D(2026, 1, 1, 10, 1, 30), 4)],
                               "s timestamp_ntz, e timestamp_ntz, staff int")
    row = df.select(minutes_between(F.col("s"), F.col("e")).alias("d")).first()
    assert row["d"] == 1.5
    wk = spark.createDataFrame([(dt.date(2021, 1, 3),)], "d date").select(F.weekofyear("d")).first()
    assert wk[0] == 53


def test_report_window_ends_at_midnight(spark, tmp_root):
    base = ("R", "svc", "c", "n", "a", "Высокое")
    write(spark, tmp_root, "incidents", [
        (1, *base, D(2024, 1, 15, 0, 0), D(2024, 1, 15, 1, 0), 4, 1, 0.5, 0.5),
        (2, *base, D(2024, 1, 15, 9, 0), D(2024, 1, 15, 10, 0), 4, 1, 0.5, 0.5),
        (3, *base, D(2024, 1, 8, 0, 0), None, None, 1, 0.5, 0.5)])
    got = incidents.incident_report(spark, tmp_root, as_of=dt.date(2024, 1, 16)).collect()
    assert [r["id"] for r in got] == [1, 3]
    assert got[0]["downtime"] == 240.0 and got[0]["colour"] == "FF9200"
    assert got[1]["duration"] is None


def test_replace_scope_with_a_far_off_date(spark):
    schema = "a string, b string, date timestamp_ntz, v int"
    target = spark.createDataFrame([("A", "x", D(2030, 6, 1), 1), ("A", "x", D(2101, 1, 1), 2)],
                                   schema)
    batch = spark.createDataFrame([("A", "x", D(2026, 1, 1), 3), ("A", "x", D(2099, 12, 31), 4)],
                                  schema)
    got = sorted(r["v"] for r in replace_scope(target, batch, ["a", "b"], "date").collect())
    assert got == [2, 3, 4]


def test_chat_scan_skips_bad_responses_and_non_text(spark):
    from switchyard.sources.chat import chat_update_scan

    # Made-up bot responses: one good message, one numeric text, an edited
    # message, a string "true", a truncated body and a failed call.
    msg = '{"update_id": %d, "message": {"message_id": 1, "from": {"id": 5, "first_name": "A"}, ' \
          '"chat": {"id": 9}, "date": 0, "text": %s}}'
    polls = spark.createDataFrame([
        (1, D(2026, 1, 1), '{"ok": true, "result": [%s, %s, {"update_id": 3, "edited_message": '
                           '{"text": "x"}}]}' % (msg % (1, '"hi"'), msg % (2, "12"))),
        (2, D(2026, 1, 1), '{"ok": "true", "result": [%s]}' % (msg % (4, '"s"'))),
        (3, D(2026, 1, 1), '{"ok": true, "result": [%s' % (msg % (5, '"t"'))),
        (4, D(2026, 1, 1), '{"ok": false, "error_code": 502}')], SCHEMAS["chat_polls"])
    rows = chat_update_scan(polls).collect()
    assert [(r["update_id"], r["text"], r["sent_at"]) for r in rows] == [(1, "hi", D(1970, 1, 1))]


def test_legacy_and_strict_switches(spark, data_dir, tmp_root):
    import pytest

    from switchyard.plans import sheets

    root = f"{data_dir}/sf0.01"
    narrow = incidents.incident_report(spark, root).count()
    wide = incidents.incident_report(spark, root, whole_end_day=True).count()
    assert wide >= narrow
    mart = workforce.workforce_mart(spark, root).collect()
    swapped = workforce.workforce_mart(spark, root, swap_acw=True).collect()
    def key(r):
        return r["date"], r["interval"], r["skill_target_id"]
    plain = {key(r): r for r in mart}
    for r in swapped:
        assert r["fact_talk_time_acw_s"] == plain[key(r)]["forecasted_talk_time_acw_s"]
    retry = runs.due_tasks(spark, root, successes_only=True).count()
    assert retry >= runs.due_tasks(spark, root).count()
    exact = {r["mail_id"]: r for r in mail.mail_triage(spark, root, exact_domain=True).collect()}
    for r in exact.values():
        if r["sender"] and r["sender"].endswith(".evil"):
            assert r["outcome"] == "untrusted"
        if r["sender"] and r["sender"].lower().endswith("@corp.example"):
            assert r["outcome"] != "untrusted"
    with pytest.raises(ValueError):
        sheets.publish_sheet_load(spark, root, f"{tmp_root}/t", "call_stats", strict=True)


def test_first_day_only_duplicates_a_reloaded_second_day(spark):
    schema = "a string, b string, date timestamp_ntz, v int"
    batch = spark.createDataFrame([("A", "x", D(2026, 1, 1), 1), ("A", "x", D(2026, 1, 2), 2)], schema)
    fixed = replace_scope(batch, batch, ["a", "b"], "date")
    legacy = replace_scope(batch, batch, ["a", "b"], "date", first_day_only=True)
    assert fixed.count() == 2 and legacy.count() == 3


def test_time_helpers_ignore_the_session_zone(spark):
    from switchyard.functions.timefn import epoch_seconds_to_ntz, instant_of, micros_of_day

    key = "spark.sql.session.timeZone"
    old = spark.conf.get(key)
    spark.conf.set(key, "America/New_York")
    try:
        # 02:30 on 2026-03-08 does not exist in New York (clocks jump from 02:00 to 03:00).
        df = spark.sql("SELECT timestamp_ntz'2026-03-08 01:30:00' AS a, "
                       "timestamp_ntz'2026-03-08 02:30:00.5' AS b, 1772946000L AS s")
        row = df.select(minutes_between(F.col("a"), F.col("b")).alias("m"),
                        micros_of_day(F.col("b")).alias("u"),
                        epoch_seconds_to_ntz(F.col("s")).alias("t"),
                        F.unix_micros(instant_of(F.col("b"))).alias("i")).first()
    finally:
        spark.conf.set(key, old)
    assert abs(row["m"] - (60 + 0.5 / 60)) < 1e-9 and row["u"] == 9_000_500_000
    assert row["t"] == D(2026, 3, 8, 5, 0) and row["i"] == 1772937000500000
