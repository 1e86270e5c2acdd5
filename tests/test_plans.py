"""Plan shape: filters reach the scan, dimensions are not shuffled twice,
and Python runs only where a job decodes files or calls handlers."""

import re

import pytest

from switchyard.plans import chat, mail, sheets, tickets, workforce


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_prunes_the_fact_scan(spark, data_dir):
    text = plan(workforce.queue_kpis(spark, f"{data_dir}/sf0.01"))
    assert re.search(r"PushedFilters: \[[^\]]*date_id", text)
    assert "ReadSchema" in text


def test_no_python_in_sql_jobs(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for df in (workforce.workforce_mart(spark, root), mail.mail_triage(spark, root),
               tickets.ticket_archive_replay(spark, root), sheets.sheet_load_call_stats(spark, root),
               chat.chat_replies(spark, root)):
        text = plan(df)
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text
        assert "BatchEvalPython" not in text


def test_triage_reads_mail_once_and_only_needed_columns(spark, data_dir):
    text = plan(mail.mail_triage(spark, f"{data_dir}/sf0.01"))
    scans = [cols for cols, path in re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*?(\S+\.parquet)", text)
             if path.endswith("mail.parquet")]
    assert len(scans) == 1
    assert "body" in scans[0] and "folder" not in scans[0] and "attachments" not in scans[0]


@pytest.mark.parametrize("job", [mail.ticket_requests, mail.thread_replies])
def test_texts_of_triaged_mail_come_from_one_scan(spark, data_dir, job):
    text = plan(job(spark, f"{data_dir}/sf0.01"))
    assert len(re.findall(r"FileScan parquet \[[^\]]*\][^\n]*?/mail\.parquet", text)) == 1
    assert "Generate" not in text


@pytest.mark.parametrize("job,columns", [
    (tickets.comment_digest, "key,fetched_at,comments"), (tickets.open_tickets, "key,fetched_at,fields,comments"),
    (tickets.referenced_attachments, "key,fetched_at,comments,attachments"), (tickets.ticket_resolution_times, "key,fetched_at,fields")])
def test_latest_snapshots_read_needed_columns(spark, data_dir, job, columns):
    text = plan(job(spark, f"{data_dir}/sf0.01"))
    for read in re.findall(r"FileScan parquet \[([^\]]*)\]", text):
        assert re.sub(r"#\d+L?", "", read) == columns


def test_mart_dimensions_are_broadcast(spark, data_dir):
    text = plan(workforce.workforce_mart(spark, f"{data_dir}/sf0.01"))
    assert text.count("BroadcastHashJoin") >= 6
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_report_window_reaches_the_scan(spark, data_dir):
    from switchyard.plans import incidents

    text = plan(incidents.incident_report(spark, f"{data_dir}/sf0.01"))
    assert re.search(r"PushedFilters: \[[^\]]*event_start", text)


def test_spine_and_audits_plan_no_cross_joins(spark, data_dir):
    from switchyard.plans import runs

    root = f"{data_dir}/sf0.01"
    for df in (workforce.calendar_spine(spark, root), runs.due_tasks(spark, root),
               runs.missed_slots(spark, root), sheets.sheet_load_timesheets(spark, root)):
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
