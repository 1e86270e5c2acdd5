"""Jobs that write tables: splits into clean and quarantine, versioned loads
and outbox appends, each run twice to show replays add nothing."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from switchyard.operators.tables import committed_versions, read_current, read_version
from switchyard.plans import chat, incidents, mail, runs, sheets, workforce
from switchyard.sources.tables import read_table


def test_queue_stats_split(spark, data_dir, tmp_root):
    root = f"{data_dir}/odd"
    workforce.split_queue_stats(spark, root, f"{tmp_root}/clean", f"{tmp_root}/bad")
    clean = read_current(spark, f"{tmp_root}/clean")
    bad = read_current(spark, f"{tmp_root}/bad")
    assert clean.count() + bad.count() == read_table(spark, root, "queue_stats").count()
    assert bad.where(F.size("reasons") == 0).count() == 0


def test_incident_quarantine(spark, data_dir, tmp_root):
    root = f"{data_dir}/odd"
    incidents.quarantine_incidents(spark, root, f"{tmp_root}/q")
    got = read_current(spark, f"{tmp_root}/q").select("id").distinct().count()
    assert got == incidents.incident_quality(spark, root).select("id").distinct().count()


def test_sheet_reload_changes_nothing(spark, data_dir, tmp_root):
    root = f"{data_dir}/sf0.001"
    for _ in range(2):
        sheets.publish_sheet_load(spark, root, f"{tmp_root}/calls", "call_stats", f"{tmp_root}/rej")
    assert committed_versions(spark, f"{tmp_root}/calls") == [0, 1]
    v0 = read_version(spark, f"{tmp_root}/calls", 0)
    v1 = read_current(spark, f"{tmp_root}/calls")
    assert v0.exceptAll(v1).count() == 0 and v1.exceptAll(v0).count() == 0


def test_triage_and_chat_publishing_is_replay_safe(spark, data_dir, tmp_root):
    root = f"{data_dir}/sf0.001"
    outcomes = mail.mail_triage(spark, root)
    landed = read_table(spark, root, "mail")
    replies = chat.chat_replies(spark, root)
    for _ in range(2):
        mail.publish_triage(outcomes, landed, f"{tmp_root}/outcomes", f"{tmp_root}/outbox", version=7)
        chat.publish_chat_replies(replies, f"{tmp_root}/queue", f"{tmp_root}/outbox")
    box = spark.read.parquet(f"{tmp_root}/outbox")
    assert box.count() == box.select("message_id").distinct().count() > 0
    assert read_current(spark, f"{tmp_root}/outcomes").count() == landed.count()
    queue = spark.read.parquet(f"{tmp_root}/queue")
    assert queue.count() == replies.where(F.col("kind") == "queued").count()


def test_mart_publish_replaces_the_later_window(spark, data_dir, tmp_root):
    import datetime as dt

    from oracle import close, normalize

    root = f"{data_dir}/sf0.01"
    workforce.publish_mart(spark, root, f"{tmp_root}/mart", as_of=dt.date(2026, 3, 14))
    workforce.publish_mart(spark, root, f"{tmp_root}/mart", as_of=dt.date(2026, 3, 16))
    want = workforce.workforce_mart_refresh(spark, root)
    got = read_current(spark, f"{tmp_root}/mart").select(*want.columns)
    g, w = normalize(got.collect()), normalize(want.collect())
    assert len(g) == len(w) and all(close(a, b) for a, b in zip(g, w))


def test_second_archive_sync_finds_no_change(spark, data_dir, tmp_root):
    from switchyard.plans import tickets

    root = f"{data_dir}/odd"
    first = tickets.sync_archive(spark, root, f"{tmp_root}/archive")
    assert first.count() == 0
    assert tickets.sync_archive(spark, root, f"{tmp_root}/archive").count() == 0


def test_archive_sync_refreshes_changed_open_tickets(spark, data_dir, tmp_root):
    from switchyard.plans import tickets
    from switchyard.plans.tickets import RECORD_COLUMNS, ticket_sync
    from switchyard.operators.tables import publish_version

    root = f"{data_dir}/odd"
    recs = tickets.snapshot_records(read_table(spark, root, "issue_snapshots"))
    ranked = recs.withColumn("rn", F.row_number().over(
        Window.partitionBy("id").orderBy(F.col("fetched_at").desc())))
    older = ranked.where(F.col("rn") == 2).select(*RECORD_COLUMNS)
    publish_version(older, f"{tmp_root}/archive")
    changes = tickets.sync_archive(spark, root, f"{tmp_root}/archive")
    assert sorted(r["id"] for r in changes.collect()) == \
        sorted(r["id"] for r in ticket_sync(spark, root).collect())
    assert tickets.sync_archive(spark, root, f"{tmp_root}/archive").count() == 0


def test_alert_and_outbox_publishing(spark, data_dir, tmp_root):
    from switchyard.plans import cycle, runs

    root = f"{data_dir}/sf0.001"
    sizes = []
    for _ in range(2):
        runs.publish_run_alerts(runs.run_alerts(spark, root), f"{tmp_root}/alerts")
        cycle.publish_outbox(spark, root, f"{tmp_root}/box")
        sizes.append(spark.read.parquet(f"{tmp_root}/box").count())
    alerts = spark.read.parquet(f"{tmp_root}/alerts")
    assert alerts.count() == runs.run_alerts(spark, root).count()
    content = spark.read.parquet(f"{tmp_root}/box").select("channel", "recipient", "subject", "body", "attachments").distinct()
    assert sizes[0] == sizes[1]
    assert content.count() == cycle.outbox_messages(spark, root).count()


def test_files_loaded_in_two_parts_equal_one_load(spark, data_dir, tmp_root):
    grid = read_table(spark, f"{data_dir}/sf0.01", "sheet_cells")
    middle = sorted(r.file for r in grid.select("file").distinct().collect())
    middle = middle[len(middle) // 2]
    grid.where(F.col("file") < middle).write.parquet(f"{tmp_root}/a/sheet_cells.parquet")
    grid.where(F.col("file") >= middle).write.parquet(f"{tmp_root}/b/sheet_cells.parquet")
    for layout in sheets.LAYOUTS:
        whole = sheets.load_layout(grid, layout)
        for part in "abb":
            sheets.publish_sheet_load(spark, f"{tmp_root}/{part}", f"{tmp_root}/{layout}", layout)
        stored = read_current(spark, f"{tmp_root}/{layout}")
        assert stored.count() == whole.count() > 0
        assert stored.exceptAll(whole).isEmpty()


def test_second_split_stores_new_rows(spark, data_dir, tmp_root):
    for part in ("sf0.001", "odd"):
        workforce.split_queue_stats(spark, f"{data_dir}/{part}", f"{tmp_root}/clean", f"{tmp_root}/bad")
        stored = read_current(spark, f"{tmp_root}/clean").count() + read_current(spark, f"{tmp_root}/bad").count()
        assert stored == read_table(spark, f"{data_dir}/{part}", "queue_stats").count()


def test_every_reply_and_alert_is_stored_once(spark, data_dir, tmp_root):
    root = f"{data_dir}/odd"
    replies, alerts = chat.chat_replies(spark, root), runs.run_alerts(spark, root)
    for _ in range(2):
        chat.publish_chat_replies(replies, f"{tmp_root}/queue", f"{tmp_root}/outbox")
        runs.publish_run_alerts(alerts, f"{tmp_root}/outbox")
    assert spark.read.parquet(f"{tmp_root}/outbox").count() == replies.count() + alerts.count()


def test_two_writers_share_one_outbox(spark, data_dir, tmp_root):
    from switchyard.plans import cycle

    root = f"{data_dir}/sf0.001"
    cycle.publish_outbox(spark, root, f"{tmp_root}/outbox")
    before = spark.read.parquet(f"{tmp_root}/outbox").count()
    mail.publish_triage(mail.mail_triage(spark, root), read_table(spark, root, "mail"), f"{tmp_root}/outcomes", f"{tmp_root}/outbox")
    chat.publish_chat_replies(chat.chat_replies(spark, root), f"{tmp_root}/queue", f"{tmp_root}/outbox")
    runs.publish_run_alerts(runs.run_alerts(spark, root), f"{tmp_root}/outbox")
    assert spark.read.parquet(f"{tmp_root}/outbox").count() == before > 0
