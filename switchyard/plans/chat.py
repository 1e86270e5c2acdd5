"""Chat bot jobs: message unnesting, command replies, the command queue and
per-user activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.fs import path_exists
from switchyard.operators.running import with_earlier_max
from switchyard.operators.tables import append_table, outbox_write
from switchyard.sources.chat import chat_update_scan, distinct_updates, read_polls
from switchyard.sources.tables import read_table

# Task names the bot accepts as commands.
DEFAULT_CATALOGUE = (
    "mail_triage", "ticket_sync", "refresh_wfm_mart", "daily_sla_report",
    "weekly_outage_report", "load_site_sheets", "export_forecast", "check_queue_alarms",
    "monthly_kpi_pack", "sync_staff_roster", "archive_mailbox", "hourly_load_report",
    "vip_callback_list", "billing_reconcile", "refresh_dashboard", "night_backup_check",
    "training_hours_report", "overtime_report", "ivr_menu_stats", "chat_digest",
)

# Bot texts: the help trigger word, the help header, the queued
# acknowledgement and the unknown-command reply.
HELP_WORD = "помоги"
HELP_HEADER = "Вот список доступных команд: \n"
QUEUED_REPLY = "Задача направлена на исполнение!"
UNKNOWN_REPLY = 'Непонятная команда. Используйте "Помоги" для вывода справки.'

# Allowed users: one named account plus the block 5000000 + 1000n + (0..9).
ALLOWED_USER_IDS = (4242000,)
ALLOWED_BLOCK_BASE = 5_000_000
ALLOWED_BLOCK_MODULUS = 1000
ALLOWED_BLOCK_WIDTH = 10


def default_allowed(user_id: Column) -> Column:
    return (user_id.isin(list(ALLOWED_USER_IDS))
            | (F.pmod(user_id - ALLOWED_BLOCK_BASE, F.lit(ALLOWED_BLOCK_MODULUS))
               < ALLOWED_BLOCK_WIDTH))


def chat_updates_from(polls: DataFrame) -> DataFrame:
    return distinct_updates(chat_update_scan(polls))


def chat_updates(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct text message of the bot's poll responses."""
    return chat_updates_from(read_table(spark, root, "chat_polls"))


def classify_commands(updates: DataFrame, catalogue: Sequence[str] = DEFAULT_CATALOGUE,
                      allowed=default_allowed) -> DataFrame:
    """Adds ``kind`` (help, queued, unknown, or ignored for users not allowed),
    ``task`` and ``reply`` to each update."""
    names = sorted(set(catalogue))
    by_lower = {}
    for name in names:
        by_lower.setdefault(name.lower(), name)
    lookup = F.create_map(*[x for k, v in by_lower.items() for x in (F.lit(k), F.lit(v))])
    listing = F.array_join(F.array_sort(F.array(*[F.lit(n) for n in names])), "\n")
    text_lower = F.lower(F.col("text"))
    matched = F.try_element_at(lookup, text_lower)
    kind = (F.when(~F.coalesce(allowed(F.col("user_id")), F.lit(False)), F.lit("ignored"))
            .when(text_lower.contains(HELP_WORD), F.lit("help"))
            .when(matched.isNotNull(), F.lit("queued"))
            .otherwise(F.lit("unknown")))
    reply = (F.when(F.col("kind") == "help", F.concat(F.lit(HELP_HEADER), listing))
             .when(F.col("kind") == "queued", F.lit(QUEUED_REPLY))
             .when(F.col("kind") == "unknown", F.lit(UNKNOWN_REPLY)))
    return (updates.withColumn("kind", kind)
            .withColumn("task", F.when(F.col("kind") == "queued", matched))
            .withColumn("reply", reply))


def chat_replies_from(updates: DataFrame, catalogue=DEFAULT_CATALOGUE,
                      allowed=default_allowed) -> DataFrame:
    classified = classify_commands(updates, catalogue, allowed)
    return (classified.where(F.col("kind") != "ignored")
            .select("update_id", "chat_id", "kind", "task", "reply"))


def chat_replies(spark: SparkSession, root: str) -> DataFrame:
    """Replies to chat commands from allowed users."""
    return chat_replies_from(chat_updates(spark, root))


def publish_chat_replies(replies: DataFrame, queue_path: str, outbox_path: str) -> None:
    """Append queued tasks to the command queue (``seq`` = update id, skipping
    ids already queued) and replies to the outbox; replays add nothing."""
    spark = replies.sparkSession
    queued = replies.where(F.col("kind") == "queued").select(F.col("update_id").alias("seq"), "task")
    if path_exists(spark, queue_path):
        queued = queued.join(spark.read.parquet(queue_path).select("seq"), "seq", "left_anti")
    append_table(queued, queue_path)
    outbox_write(reply_messages(replies), outbox_path, key_col="source_key")


def reply_messages(replies: DataFrame) -> DataFrame:
    return replies.select(
        F.lit("chat_reply").alias("channel"), F.col("chat_id").cast("string").alias("recipient"),
        F.lit(None).cast("string").alias("cc"), F.lit(None).cast("string").alias("subject"),
        F.col("reply").alias("body"), F.array().cast("array<string>").alias("attachments"),
        F.col("update_id").alias("source_key"))


def requested_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct catalogue tasks requested through chat, with request counts."""
    queued = chat_replies(spark, root).where(F.col("kind") == "queued")
    return queued.groupBy("task").agg(F.count(F.lit(1)).alias("requests"))


def chat_user_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per user and day: messages and how the bot answered them."""
    classified = classify_commands(chat_updates(spark, root))
    return classified.groupBy("user_id", F.to_date("sent_at").alias("date")).agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("help", "queued", "unknown", "ignored")])


def latest_chat_update(spark: SparkSession, root: str) -> DataFrame:
    """The latest text message of every chat (largest update id)."""
    updates = chat_updates(spark, root)
    latest = updates.groupBy("chat_id").agg(
        F.max_by(F.struct("update_id", "sent_at", "text"), F.col("update_id")).alias("m"))
    return latest.select("chat_id", "m.update_id", "m.sent_at", "m.text")


def poll_offsets_from(polls: DataFrame) -> DataFrame:
    """What each poll brought beyond all earlier ones.

    ``offset`` is the id to read on from, one after the largest that any
    earlier poll brought.  ``updates`` counts the distinct ids of the poll,
    ``fresh`` those from the offset on, and ``lost`` the ids missing between
    the offset and the first fresh one.
    """
    ids = F.array_compact(F.array_distinct(F.transform(
        "result", lambda u: F.try_variant_get(u, "$.update_id", "bigint"))))
    brought = read_polls(polls).select("poll_id", "fetched_at", "state", F.coalesce(ids, F.array().cast("array<bigint>")).alias("ids"))
    brought = brought.withColumn("newest", F.array_max("ids"))
    after = with_earlier_max(brought, "newest", ("fetched_at", "poll_id"), "earlier")
    after = after.withColumn("offset", F.col("earlier") + 1).withColumn(
        "new", F.filter("ids", lambda i: F.col("offset").isNull() | (i >= F.col("offset"))))
    return after.select(
        "poll_id", "state", "offset", F.size("ids").alias("updates"), F.size("new").alias("fresh"),
        F.coalesce(F.array_min("new") - F.col("offset"), F.lit(0)).alias("lost"))


def chat_poll_offsets(spark: SparkSession, root: str) -> DataFrame:
    """For every bot poll, where to read on, what was new and what was lost before it."""
    return poll_offsets_from(read_table(spark, root, "chat_polls"))


CHAT_POLL_OFFSETS_SQL = """
WITH p AS (SELECT poll_id, fetched_at, CASE WHEN NOT json_valid(response) THEN 'malformed'
    WHEN json_type(response, '$.ok') = 'BOOLEAN' AND response->>'$.ok' = 'true' THEN 'ok' ELSE 'failed' END AS state, response
  FROM chat_polls),
b AS (SELECT poll_id, fetched_at, state, CASE WHEN state = 'ok' THEN
    list_distinct(list_transform(json_extract(response, '$.result[*]'), lambda u: CAST(u->>'$.update_id' AS BIGINT))) ELSE [] END AS ids FROM p),
o AS (SELECT *, 1 + MAX(list_max(ids)) OVER (ORDER BY fetched_at, poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS o FROM b),
f AS (SELECT *, CASE WHEN o IS NULL THEN ids ELSE list_filter(ids, lambda i: i >= o) END AS new FROM o)
SELECT poll_id, state, o AS "offset", CAST(len(ids) AS INTEGER) AS updates, CAST(len(new) AS INTEGER) AS fresh,
  COALESCE(list_min(new) - o, 0) AS lost FROM f
"""

_UPDATES_SQL = """
  WITH p AS (SELECT poll_id, response FROM chat_polls
             WHERE json_valid(response) AND json_type(response, '$.ok') = 'BOOLEAN'
               AND response->>'$.ok' = 'true'),
  u AS (SELECT poll_id, UNNEST(json_extract(response, '$.result[*]')) AS u FROM p),
  m AS (SELECT poll_id, CAST(u->>'$.update_id' AS BIGINT) AS update_id,
          CAST(u->>'$.message.message_id' AS BIGINT) AS message_id,
          CAST(u->>'$.message.from.id' AS BIGINT) AS user_id,
          u->>'$.message.from.first_name' AS first_name,
          CAST(u->>'$.message.chat.id' AS BIGINT) AS chat_id,
          CAST(make_timestamp(CAST(u->>'$.message.date' AS BIGINT) * 1000000) AS TIMESTAMP) AS sent_at,
          u->>'$.message.text' AS text
        FROM u WHERE json_type(u, '$.message') = 'OBJECT'
          AND json_type(u, '$.message.text') = 'VARCHAR')
  SELECT update_id, message_id, user_id, first_name, chat_id, sent_at, text FROM m
  QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY poll_id) = 1"""

CHAT_UPDATES_SQL = _UPDATES_SQL

_CATALOGUE_SQL = "[" + ", ".join(f"'{n}'" for n in DEFAULT_CATALOGUE) + "]"

CLASSIFIED_SQL = f"""
  WITH x AS ({_UPDATES_SQL}),
  c AS (SELECT x.*, (user_id = 4242000 OR ((user_id - 5000000) % 1000 + 1000) % 1000 < 10) AS allowed,
          list_filter({_CATALOGUE_SQL}, lambda n: lower(n) = lower(x.text))[1] AS hit FROM x)
  SELECT c.*, CASE WHEN NOT allowed THEN 'ignored'
    WHEN contains(lower(text), 'помоги') THEN 'help'
    WHEN hit IS NOT NULL THEN 'queued' ELSE 'unknown' END AS kind FROM c"""

CHAT_REPLIES_SQL = f"""
WITH k AS ({CLASSIFIED_SQL})
SELECT update_id, chat_id, kind, CASE WHEN kind = 'queued' THEN hit END AS task,
  CASE kind WHEN 'help' THEN 'Вот список доступных команд: ' || chr(10)
      || array_to_string(list_sort({_CATALOGUE_SQL}), chr(10))
    WHEN 'queued' THEN 'Задача направлена на исполнение!'
    ELSE 'Непонятная команда. Используйте "Помоги" для вывода справки.' END AS reply
FROM k WHERE kind <> 'ignored'
"""

REQUESTED_TASKS_SQL = f"""
WITH k AS ({CLASSIFIED_SQL})
SELECT hit AS task, COUNT(*) AS requests FROM k WHERE kind = 'queued' GROUP BY ALL
"""

CHAT_USER_ACTIVITY_SQL = f"""
WITH k AS ({CLASSIFIED_SQL})
SELECT user_id, CAST(sent_at AS DATE) AS date, COUNT(*) AS messages,
  COUNT(*) FILTER (WHERE kind = 'help') AS help, COUNT(*) FILTER (WHERE kind = 'queued') AS queued,
  COUNT(*) FILTER (WHERE kind = 'unknown') AS unknown, COUNT(*) FILTER (WHERE kind = 'ignored') AS ignored
FROM k GROUP BY ALL
"""

LATEST_CHAT_UPDATE_SQL = f"""
WITH x AS ({_UPDATES_SQL})
SELECT chat_id, update_id, sent_at, text FROM x
QUALIFY row_number() OVER (PARTITION BY chat_id ORDER BY update_id DESC) = 1
"""
