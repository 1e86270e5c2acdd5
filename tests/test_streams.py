"""Streams read landed files in several micro-batches, stop, restart from the
checkpoint, and end equal to the batch job over the whole table."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import close, normalize
from switchyard.operators.tables import committed_versions, read_current, version_path
from switchyard.plans import chat, mail, runs, tickets, workforce
from switchyard.streaming import jobs as J

SOURCE = "sf0.001"


def land(src_root, dst_root, name, first, last, parts, sort_by=None):
    """Copy rows of ``name`` into ``parts`` files ``name-NNNN.parquet``,
    numbered ``first`` .. ``last - 1`` of the split."""
    table = pq.read_table(f"{src_root}/{name}.parquet")
    if sort_by:
        table = table.sort_by(sort_by)
    step = -(-table.num_rows // parts)
    for i in range(first, last):
        pq.write_table(table.slice(i * step, step), f"{dst_root}/{name}-{i:04d}.parquet")


def copy_static(src_root, dst_root, *names):
    for name in names:
        shutil.copy(f"{src_root}/{name}.parquet", f"{dst_root}/{name}.parquet")


def same(got, want):
    g, w = normalize(got.select(*want.columns).collect()), normalize(want.collect())
    assert len(g) == len(w)
    assert all(close(a, b) for a, b in zip(g, w))


@pytest.fixture()
def src(data_dir):
    return f"{data_dir}/{SOURCE}"


def test_chat_updates_once_across_polls_and_restarts(spark, src, tmp_root):
    land_dir, out, ck = f"{tmp_root}/land", f"{tmp_root}/out", f"{tmp_root}/ck"
    os.makedirs(land_dir)
    land(src, land_dir, "chat_polls", 0, 2, 4, sort_by="poll_id")
    J._drain(J.start_chat_updates(spark, land_dir, out, ck, max_files=1))
    land(src, land_dir, "chat_polls", 2, 4, 4, sort_by="poll_id")
    J._drain(J.start_chat_updates(spark, land_dir, out, ck, max_files=1))
    J._drain(J.start_chat_updates(spark, land_dir, out, ck, max_files=1))
    same(spark.read.parquet(out), chat.chat_updates(spark, src))


def test_mail_triage_once_per_mail(spark, src, tmp_root):
    land_dir = f"{tmp_root}/land"
    os.makedirs(land_dir)
    copy_static(src, land_dir, "lexicon", "issue_snapshots")
    args = (spark, land_dir, f"{tmp_root}/outcomes", f"{tmp_root}/outbox", f"{tmp_root}/ck")
    land(src, land_dir, "mail", 0, 1, 3)
    J._drain(J.start_mail_triage(*args, max_files=1))
    land(src, land_dir, "mail", 1, 3, 3)
    J._drain(J.start_mail_triage(*args, max_files=1))
    got = J.read_batches(spark, f"{tmp_root}/outcomes", J.TRIAGE_COLUMNS).drop("batch_id")
    same(got, mail.mail_triage(spark, src))
    outbox = spark.read.parquet(f"{tmp_root}/outbox")
    assert outbox.count() == outbox.select("message_id").distinct().count()


def test_run_alerts_keep_repeats_but_not_replays(spark, src, tmp_root):
    land_dir, out, ck = f"{tmp_root}/land", f"{tmp_root}/out", f"{tmp_root}/ck"
    os.makedirs(land_dir)
    land(src, land_dir, "run_log", 0, 2, 3)
    J._drain(J.start_run_alerts(spark, land_dir, out, ck, max_files=1))
    land(src, land_dir, "run_log", 2, 3, 3)
    J._drain(J.start_run_alerts(spark, land_dir, out, ck, max_files=1))
    J._drain(J.start_run_alerts(spark, land_dir, out, ck, max_files=1))
    same(spark.read.parquet(out), runs.run_alerts(spark, src))


def test_last_success_in_time_order(spark, src, tmp_root):
    land_dir, out, ck = f"{tmp_root}/land", f"{tmp_root}/out", f"{tmp_root}/ck"
    os.makedirs(land_dir)
    land(src, land_dir, "run_log", 0, 2, 4, sort_by="ts")
    J._drain(J.start_last_success(spark, land_dir, out, ck, max_files=1))
    land(src, land_dir, "run_log", 2, 4, 4, sort_by="ts")
    J._drain(J.start_last_success(spark, land_dir, out, ck, max_files=1))
    log = spark.read.parquet(f"{src}/run_log.parquet").where(F.col("status") == "Done")
    want = log.groupBy("task", F.to_date("ts").alias("date")).agg(F.max("ts").alias("last_success"))
    same(J.read_last_success(spark, out), want)


def test_queue_kpis_count_each_row_once(spark, src, tmp_root):
    land_dir, result, ck = f"{tmp_root}/land", f"{tmp_root}/result", f"{tmp_root}/ck"
    os.makedirs(land_dir)
    copy_static(src, land_dir, "interval_bridge", "queue_skills")
    land(src, land_dir, "queue_stats", 0, 2, 4)
    J._drain(J.start_queue_kpis(spark, land_dir, result, ck, max_files=1))
    land(src, land_dir, "queue_stats", 2, 4, 4)
    J._drain(J.start_queue_kpis(spark, land_dir, result, ck, max_files=1))
    same(read_current(spark, result), workforce.queue_kpis(spark, src))


def test_ticket_sync_equals_replay_when_polls_arrive_in_order(spark, src, tmp_root):
    land_dir, arch, ck = f"{tmp_root}/land", f"{tmp_root}/archive", f"{tmp_root}/ck"
    os.makedirs(land_dir)
    args = (spark, land_dir, arch, f"{tmp_root}/outbox", ck)
    land(src, land_dir, "issue_snapshots", 0, 2, 4, sort_by="fetched_at")
    J._drain(J.start_ticket_sync(*args, max_files=1, compact_every=3))
    land(src, land_dir, "issue_snapshots", 2, 4, 4, sort_by="fetched_at")
    J._drain(J.start_ticket_sync(*args, max_files=1, compact_every=3))
    listed = [spark.read.parquet(version_path(spark, arch, v)).where("path is not null").count() for v in committed_versions(spark, arch)]
    assert listed == [1, 2, 1, 2]  # merged at the third
    same(J.read_archive(spark, arch), tickets.ticket_archive_replay(spark, src))


def test_commands_collapse_repeats_within_a_batch_only(spark, src, tmp_root):
    land_dir = f"{tmp_root}/land"
    os.makedirs(land_dir)
    land(src, land_dir, "chat_polls", 0, 3, 3, sort_by="poll_id")
    J._drain(J.start_commands(spark, land_dir, f"{tmp_root}/handoff", f"{tmp_root}/runs",
                              f"{tmp_root}/ck", max_files=1))
    handed = J.read_batches(spark, f"{tmp_root}/handoff", J.HANDOFF_COLUMNS)
    queued = chat.chat_replies(spark, src).where(F.col("kind") == "queued")
    assert handed.agg(F.sum("requests")).first()[0] == queued.count()
    per_batch = handed.groupBy("batch_id", "task").count().agg(F.max("count")).first()[0]
    assert per_batch in (None, 1)


def test_chat_updates_with_bounded_dedup_state(spark, src, tmp_root):
    land_dir, out, ck = f"{tmp_root}/land", f"{tmp_root}/out", f"{tmp_root}/ck"
    os.makedirs(land_dir)
    land(src, land_dir, "chat_polls", 0, 3, 3, sort_by="poll_id")
    J._drain(J.start_chat_updates(spark, land_dir, out, ck, lateness="30 days", max_files=1))
    same(spark.read.parquet(out), chat.chat_updates(spark, src))


@pytest.mark.parametrize("job,table", [(J.stream_last_success, "run_log"), (J.stream_mail_triage, "mail"), (J.stream_ticket_sync, "issue_snapshots")])
def test_streams_of_nothing_are_empty_tables(spark, src, tmp_root, job, table):
    full = job(spark, src)
    os.makedirs(f"{tmp_root}/{table}.parquet")
    copy_static(src, tmp_root, *({"lexicon", "issue_snapshots"} - {table}))
    empty = job(spark, tmp_root)
    assert empty.count() == 0 and empty.dtypes == full.dtypes
