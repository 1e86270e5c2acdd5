"""Structured Streaming jobs over landed files.

Every job reads its table as a file stream with the declared schema and
keeps a checkpoint, so a restart resumes where it stopped.  Sinks are
replay-safe: the file sink commits through its own log, and ``foreachBatch``
sinks write each micro-batch to a folder (or table version) named by the
batch id; a replayed batch finds that output committed and adds nothing.
Outgoing messages are keyed by a content digest.

Each ``start_*`` function returns the running ``StreamingQuery``; the
matching ``stream_*`` function drains what has landed into a fresh folder
under the session's checkpoint root and returns the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.fs import list_children
from switchyard.functions.timefn import instant_of
from switchyard.operators import workforce as W
from switchyard.operators.handlers import apply_handlers
from switchyard.operators.tables import committed_attempt, outbox_write, read_current, upsert_rows, write_once
from switchyard.plans import mail as mailjobs
from switchyard.plans.chat import classify_commands
from switchyard.plans.runs import alerts_from
from switchyard.plans.tickets import (CLOSED, RECORD_COLUMNS, change_messages, last_steps, record_columns,
                                      referenced_files, replay_steps)
from switchyard.session import run_folder
from switchyard.sources.chat import UPDATE_COLUMNS, chat_update_scan
from switchyard.sources.tables import read_table, stream_table

BATCH_DIR = "b="


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/{BATCH_DIR}{batch_id:010d}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to the folder of that batch id, once."""
    write_once(df.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_path(folder, batch_id))


def read_batches(spark: SparkSession, folder: str, columns) -> DataFrame | None:
    """Rows of every committed micro-batch under ``folder``, or None if there is none."""
    paths = []
    for name, is_dir in list_children(spark, folder):
        if is_dir and name.startswith(BATCH_DIR):
            done = committed_attempt(spark, f"{folder.rstrip('/')}/{name}")
            if done is not None:
                paths.append(done)
    if not paths:
        return None
    return spark.read.parquet(*paths).select(*columns, "batch_id")


def _start(df_writer, checkpoint: str, trigger: dict | None):
    writer = df_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Chat updates ---------------------------------------------------------------

def new_updates(spark: SparkSession, root: str, lateness: str | None, max_files: int | None) -> DataFrame:
    """Text messages as they land, each id once (within ``lateness``, if given)."""
    updates = chat_update_scan(stream_table(spark, root, "chat_polls", max_files)).drop("poll_id")
    if lateness is None:
        return updates.dropDuplicates(["update_id"])
    return (updates.withColumn("_t", instant_of(F.col("sent_at"))).withWatermark("_t", lateness)
            .dropDuplicatesWithinWatermark(["update_id"]).drop("_t"))


def start_chat_updates(spark: SparkSession, root: str, out_path: str, checkpoint: str,
                       lateness: str | None = None, max_files: int | None = None,
                       trigger: dict | None = None):
    """Unnest poll responses as they land; each update id is written once.

    Seen update ids are streaming state.  Without ``lateness`` they are kept
    for good (exact); with it, ids are dropped once the watermark on the
    message time passes, bounding the state.
    """
    updates = new_updates(spark, root, lateness, max_files)
    writer = (updates.select(*UPDATE_COLUMNS).writeStream.format("parquet")
              .option("path", out_path).outputMode("append"))
    return _start(writer, checkpoint, trigger)


def stream_chat_updates(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "stream_chat_updates")
    _drain(start_chat_updates(spark, root, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out").select(*UPDATE_COLUMNS)


# Run alerts ----------------------------------------------------------------

def start_run_alerts(spark: SparkSession, root: str, out_path: str, checkpoint: str,
                     max_files: int | None = None, trigger: dict | None = None):
    """Alerts for pushed runs as run-log rows land (stateless, exactly once
    through the file sink's commit log)."""
    alerts = alerts_from(stream_table(spark, root, "run_log", max_files))
    writer = alerts.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return _start(writer, checkpoint, trigger)


def stream_run_alerts(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "stream_run_alerts")
    _drain(start_run_alerts(spark, root, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out").select("ts", "task", "message")


# Last success per task and day -------------------------------------------------

def start_last_success(spark: SparkSession, root: str, out_dir: str, checkpoint: str,
                       lateness: str = "7 days", max_files: int | None = None,
                       trigger: dict | None = None):
    """Running last successful run per task and day.

    The day window is keyed on the wall time read as UTC, so it matches the
    calendar date of the naive timestamp; the watermark lets Spark drop a
    day's state once it is ``lateness`` behind the newest run seen.
    """
    done = (stream_table(spark, root, "run_log", max_files)
            .where(F.col("status") == "Done")
            .withColumn("event_time", instant_of(F.col("ts"))))
    agg = (done.withWatermark("event_time", lateness)
           .groupBy("task", F.window("event_time", "1 day"), F.to_date("ts").alias("date"))
           .agg(F.max("ts").alias("last_success"))
           .select("task", "date", "last_success"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_rows(batch, out_dir, ("task", "date"), version=batch_id)

    return _start(agg.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def read_last_success(spark: SparkSession, out_dir: str) -> DataFrame:
    found = read_current(spark, out_dir)
    return found if found is not None else spark.createDataFrame([], "task string, date date, last_success timestamp_ntz")


def stream_last_success(spark: SparkSession, root: str, lateness: str = "7 days") -> DataFrame:
    run = run_folder(spark, "stream_last_success")
    _drain(start_last_success(spark, root, f"{run}/out", f"{run}/checkpoint", lateness))
    return read_last_success(spark, f"{run}/out")


# Queue KPIs ----------------------------------------------------------------

QUEUE_KPI_KEYS = ("date", "interval", "skill_id")


def start_queue_kpis(spark: SparkSession, root: str, result_dir: str, checkpoint: str,
                     as_of=W.DEFAULT_AS_OF, zone: str = W.DEFAULT_ZONE,
                     skills=W.DEFAULT_SKILLS, max_files: int | None = None,
                     trigger: dict | None = None):
    """Keep the queue KPI table current while counter files land.

    Counter rows join the static bridge and skill links, the aggregate state
    lives in the state store, and after each micro-batch the changed groups
    alone are written to a new version of the result table (version = batch id,
    so a replay finds it written).
    """
    bridge = W.local_window(W.zone_bridge(read_table(spark, root, "interval_bridge"), zone), as_of)
    bounds = W.utc_date_bounds(bridge)
    facts = W.localize(W.prune_to(stream_table(spark, root, "queue_stats", max_files), bounds),
                       bridge)
    kpis = W.queue_kpis_from(facts, W.queue_links(read_table(spark, root, "queue_skills"), skills))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_rows(batch, result_dir, QUEUE_KPI_KEYS, version=batch_id)

    return _start(kpis.writeStream.outputMode("update").foreachBatch(sink), checkpoint, trigger)


def stream_queue_kpis(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "stream_queue_kpis")
    _drain(start_queue_kpis(spark, root, f"{run}/result", f"{run}/checkpoint"))
    result = read_current(spark, f"{run}/result")
    if result is None:
        return W.queue_kpis_from(W.localize(read_table(spark, root, "queue_stats"),
                                            W.zone_bridge(read_table(spark, root, "interval_bridge"),
                                                          W.DEFAULT_ZONE)).where(F.lit(False)),
                                 W.queue_links(read_table(spark, root, "queue_skills")))
    return result


# Mail triage ---------------------------------------------------------------

TRIAGE_COLUMNS = mailjobs.OUTCOME_COLUMNS


def start_mail_triage(spark: SparkSession, root: str, outcome_dir: str, outbox_dir: str,
                      checkpoint: str, max_files: int | None = None,
                      trigger: dict | None = None, **params):
    """Triage mail as it lands, against lexicon and tickets read afresh for
    every micro-batch.  The checkpoint replaces deleting processed mail."""
    mail = stream_table(spark, root, "mail", max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        triaged = mailjobs.triaged_mail(batch, read_table(spark, root, "lexicon"),
                                        read_table(spark, root, "issue_snapshots"), **params).persist()
        write_batch(triaged.select(*TRIAGE_COLUMNS), outcome_dir, batch_id)
        messages = (mailjobs.request_messages(mailjobs.requests_from(triaged))
                    .unionByName(mailjobs.comment_messages(mailjobs.replies_from(triaged))))
        outbox_write(messages, outbox_dir, key_col="source_key")
        triaged.unpersist()

    return _start(mail.writeStream.foreachBatch(sink), checkpoint, trigger)


def stream_mail_triage(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "stream_mail_triage")
    _drain(start_mail_triage(spark, root, f"{run}/outcomes", f"{run}/outbox", f"{run}/checkpoint"))
    outcomes = read_batches(spark, f"{run}/outcomes", TRIAGE_COLUMNS)
    if outcomes is None:
        schema = "mail_id bigint, sender string, subj string, outcome string, ticket_key string, score int"
        return spark.createDataFrame([], schema)
    return outcomes.drop("batch_id")


# Ticket archive ------------------------------------------------------------

def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame | None:
    """The current ticket archive."""
    archive = read_current(spark, archive_dir)
    return None if archive is None else archive.select(*RECORD_COLUMNS, "changes")


def start_ticket_sync(spark: SparkSession, root: str, archive_dir: str, outbox_dir: str,
                      checkpoint: str, closed=CLOSED, max_files: int | None = None,
                      trigger: dict | None = None, cc: str | None = None,
                      compact_every: int = 20):
    """Keep the ticket archive current as snapshots land.

    A snapshot replaces the archived record when the archived status is open
    and the resolution date or digest changed; snapshots not newer than the last one
    seen are ignored.  Each micro-batch replays its snapshots on top of the stored records of its tickets
    and writes those records alone, as a version named by the batch: a replayed
    batch finds it written and works out the same change mails again, which
    are keyed by ticket and poll.
    """
    snaps = stream_table(spark, root, "issue_snapshots", max_files)
    recs = snaps.select(*record_columns(), "fetched_at",
                        referenced_files(F.col("comments"), F.col("attachments")).alias("files"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        archive = read_current(spark, archive_dir, before=batch_id)
        steps = replay_steps(batch.dropDuplicates(["id", "fetched_at"]), archive, closed).persist()
        upsert_rows(last_steps(steps).drop("applied_at"), archive_dir, ["id"], batch_id, compact_every)
        outbox_write(change_messages(steps.where("replaces"), **({"cc": cc} if cc else {})), outbox_dir, key_col="source_key")
        steps.unpersist()

    return _start(recs.writeStream.foreachBatch(sink), checkpoint, trigger)


def stream_ticket_sync(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "stream_ticket_sync")
    _drain(start_ticket_sync(spark, root, f"{run}/archive", f"{run}/outbox", f"{run}/checkpoint"))
    archive = read_archive(spark, f"{run}/archive")
    if archive is None:
        records = read_table(spark, root, "issue_snapshots").limit(0).select(*record_columns())
        return records.withColumn("changes", F.lit(0))
    return archive


# Command queue -------------------------------------------------------------

HANDOFF_COLUMNS = ("task", "requests", "first_requested_at")


def start_commands(spark: SparkSession, root: str, handoff_dir: str, runs_dir: str,
                   checkpoint: str, max_files: int | None = None, trigger: dict | None = None,
                   lateness: str | None = None):
    """Drain chat-queued commands: each micro-batch hands its distinct
    requested catalogue tasks to the task cycle, whose run-log rows are
    written under the same batch id.  ``lateness`` bounds the state as in ``start_chat_updates``."""
    queued = classify_commands(new_updates(spark, root, lateness, max_files)).where(F.col("kind") == "queued")

    def sink(batch: DataFrame, batch_id: int) -> None:
        tasks = batch.groupBy("task").agg(F.count(F.lit(1)).alias("requests"),
                                          F.min("sent_at").alias("first_requested_at")).persist()
        write_batch(tasks, handoff_dir, batch_id)
        requests = tasks.select(
            F.lit("chat").alias("origin"), F.col("task").alias("name"),
            F.lit("acknowledge").alias("handler"), F.lit(None).cast("string").alias("customer"),
            F.col("first_requested_at").alias("requested_at"), F.lit("{}").alias("params"),
            F.lit(True).alias("push_it"))
        write_batch(apply_handlers(requests, worker="command-queue"), runs_dir, batch_id)
        tasks.unpersist()

    return _start(queued.writeStream.foreachBatch(sink), checkpoint, trigger)


def stream_commands(spark: SparkSession, root: str) -> DataFrame:
    """The tasks handed to the cycle, per micro-batch."""
    run = run_folder(spark, "stream_commands")
    _drain(start_commands(spark, root, f"{run}/handoff", f"{run}/runs", f"{run}/checkpoint"))
    handed = read_batches(spark, f"{run}/handoff", HANDOFF_COLUMNS)
    if handed is None:
        schema = "task string, requests bigint, first_requested_at timestamp_ntz, batch_id bigint"
        return spark.createDataFrame([], schema)
    return handed.select("batch_id", *HANDOFF_COLUMNS)
