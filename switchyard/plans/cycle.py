"""The request cycle and outgoing messages.

* ``merged_requests`` - one feed of task requests: routed mail, chat
  commands and due schedules (a task requested and due appears twice).
* ``task_cycle`` - runs each request's handler and yields run-log rows.
* ``work_off_requests`` - the same loop with a stored log: each request runs
  once, and what ran is no longer due.
* ``outbox_messages`` - every outgoing message of one cycle with a
  content-derived id, so a replayed cycle never sends twice.
* ``ticket_notifications`` - chat posts and mails about tracker events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.fs import path_exists
from switchyard.functions.text import content_digest, spell_digits
from switchyard.functions.timefn import check_of, ntz_literal
from switchyard.operators.handlers import Handler, apply_handlers
from switchyard.operators.schedule import DEFAULT_RULES, rules_frame
from switchyard.operators.tables import OUTBOX_CONTENT, append_table, not_stored, outbox_write, with_message_id
from switchyard.plans import chat, mail as mailjobs, runs, tickets
from switchyard.sources.tables import read_table

# Digit names used when a ticket key is spelled out in a chat post.
DIGIT_WORDS = ("ноль", "один", "два", "три", "четыре", "пять", "шесть", "семь",
               "восемь", "девять")

# Texts of tracker notices: new-ticket chat post, receipt mail, relayed
# comment chat post and change mail.
NEW_TICKET_POST = "Новая заявка "
RECEIPT_TEXT = "Обращение принято, номер задачи: "
COMMENT_POST_KEY = "\nК задаче "
CHANGE_TEXT = "Изменилась заявка "


def merged_requests_from(mail_requests: DataFrame, chat_replies: DataFrame,
                         chat_updates: DataFrame, due: DataFrame) -> DataFrame:
    from_mail = mail_requests.select(
        F.lit("mail").alias("origin"), "name", "customer",
        F.col("sent_on").alias("requested_at"), F.col("mail_id").alias("source_id"))
    queued = chat_replies.where(F.col("kind") == "queued").select("update_id", "task")
    from_chat = queued.join(chat_updates.select("update_id", "sent_at"), "update_id").select(
        F.lit("chat").alias("origin"), F.col("task").alias("name"),
        F.lit(None).cast("string").alias("customer"), F.col("sent_at").alias("requested_at"),
        F.col("update_id").alias("source_id"))
    from_due = due.select(
        F.lit("due").alias("origin"), F.col("task").alias("name"),
        F.lit(None).cast("string").alias("customer"), F.col("instant").alias("requested_at"),
        F.lit(None).cast("bigint").alias("source_id"))
    return from_mail.unionByName(from_chat).unionByName(from_due)


def merged_requests(spark: SparkSession, root: str) -> DataFrame:
    """Bag union of routed mail, chat commands and due tasks."""
    updates = chat.chat_updates(spark, root)
    return merged_requests_from(mailjobs.mail_requests(spark, root),
                                chat.chat_replies_from(updates), updates,
                                runs.due_tasks(spark, root))


def cycle_requests(spark: SparkSession, root: str) -> DataFrame:
    """Merged requests with the handler and parameters each one runs with."""
    routed = mailjobs.mail_requests(spark, root)
    params = F.to_json(F.struct("subject", "attachments", "body",
                                F.col("sent_on").cast("string").alias("sent_on")))
    mail_part = routed.select(
        F.lit("mail").alias("origin"), "name", "handler", "customer",
        F.col("sent_on").alias("requested_at"), F.col("mail_id").alias("source_id"),
        params.alias("params"), F.lit(False).alias("push_it"))
    others = merged_requests(spark, root).where(F.col("origin") != "mail").select(
        "origin", "name", F.lit("acknowledge").alias("handler"), "customer", "requested_at",
        "source_id", F.lit("{}").alias("params"),
        (F.col("origin") == "chat").alias("push_it"))
    return mail_part.unionByName(others)


def task_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Run every merged request's handler; one run-log row per request."""
    return apply_handlers(cycle_requests(spark, root))


LOGGED = "request_id string, ts timestamp_ntz, task string, origin string, source_id bigint, customer string, status string, error string, date date"


def request_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """The stored outcomes of all requests worked off so far."""
    if not path_exists(spark, log_dir):
        return spark.createDataFrame([], LOGGED)
    return spark.read.schema(LOGGED).parquet(log_dir)


def waiting_requests(spark: SparkSession, root: str, done: DataFrame, first: dt.datetime, last: dt.datetime,
                     every_s: int, rules=DEFAULT_RULES) -> DataFrame:
    """Every request that a check from ``first`` to ``last`` finds, with that check's time ``ts``.

    Routed mail and chat commands are found by the first check after they
    arrived, a command once per check however often it was given.  Tasks are due by the run
    log and by the outcomes in ``done``.
    """
    def found(requests: DataFrame, arrived: str) -> DataFrame:
        check = F.greatest(check_of(F.col(arrived), first, every_s), F.lit(0))
        ts = ntz_literal(first) + F.make_dt_interval(secs=check * every_s)
        return requests.withColumn("ts", ts).where(F.col("ts") <= ntz_literal(last))

    mail = found(mailjobs.mail_requests(spark, root), "sent_on").select(
        "ts", F.lit("mail").alias("origin"), "name", "handler", "customer", F.col("mail_id").alias("source_id"),
        F.to_json(F.struct("subject", "attachments", "body")).alias("params"))
    queued = chat.classify_commands(chat.chat_updates(spark, root)).where(F.col("kind") == "queued")
    asked = found(queued, "sent_at").select("ts", F.lit("chat").alias("origin"), F.col("task").alias("name")).distinct()
    runs_so_far = read_table(spark, root, "run_log").select("ts", "task").unionByName(done.select("ts", "task"))
    due = runs.due_tasks_from(runs_so_far, rules_frame(spark, rules), first, last, every_s, started=True).select(
        F.col("instant").alias("ts"), F.lit("due").alias("origin"), F.col("task").alias("name"))
    plain = asked.unionByName(due).withColumn("handler", F.lit("acknowledge"))
    return mail.unionByName(plain, allowMissingColumns=True)


def work_off_requests(spark: SparkSession, root: str, log_dir: str, handlers: Mapping[str, Handler] | None = None,
                      first: dt.datetime = runs.FIRST_CHECK, last: dt.datetime = runs.LAST_CHECK,
                      every_s: int = runs.CHECK_EVERY_S, rules=DEFAULT_RULES) -> None:
    """Run the handlers of all waiting requests and append each outcome to the
    stored log once.

    A request is known by its check, origin, task and source.  Requests in the
    log are not run again, and a task that ran is no longer due, so a repeated
    call appends nothing.
    """
    waiting = waiting_requests(spark, root, request_log(spark, log_dir), first, last, every_s, rules)
    known = waiting.withColumns({
        "request_id": content_digest(*[F.col(c).cast("string") for c in ("ts", "origin", "name", "source_id")]),
        "date": F.to_date("ts"), "requested_at": F.col("ts"), "push_it": F.lit(False)})
    new = not_stored(known, log_dir, "request_id", "date")
    outcomes = apply_handlers(new, handlers, carry=("request_id", "source_id", "date"))
    logged = outcomes.withColumnRenamed("system", "origin").select(*spark.createDataFrame([], LOGGED).columns)
    append_table(logged.repartition("date"), log_dir, partition_by=("date",))


def _message(df: DataFrame, channel: str, recipient=None, cc=None, subject=None, body=None,
             attachments=None) -> DataFrame:
    def text(c):
        return (c if c is not None else F.lit(None)).cast("string")
    return df.select(
        F.lit(channel).alias("channel"), text(recipient).alias("recipient"),
        text(cc).alias("cc"), text(subject).alias("subject"), text(body).alias("body"),
        (attachments if attachments is not None else F.array()).cast("array<string>")
        .alias("attachments"))


def outbox_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every outgoing message of one cycle, one row per distinct content."""
    outcomes = mailjobs.triaged_mail(*[read_table(spark, root, t) for t in ("mail", "lexicon", "issue_snapshots")])
    requests = mailjobs.requests_from(outcomes)
    replies = mailjobs.replies_from(outcomes)
    changes = tickets.ticket_change_mail(spark, root)
    alerts = runs.run_alerts(spark, root)
    chat_replies = chat.chat_replies(spark, root)
    parts = [
        _message(requests, "new_issue", subject=F.col("summary"), body=F.col("description")),
        _message(replies, "issue_comment", recipient=F.col("ticket_key"), body=F.col("body")),
        _message(changes, "mail", recipient=F.col("recipient"), cc=F.col("cc"),
                 subject=F.col("subject"), body=F.col("body"), attachments=F.col("attachments")),
        _message(alerts, "chat", body=F.col("message")),
        _message(chat_replies, "chat_reply", recipient=F.col("chat_id"), body=F.col("reply")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_message_id(out).select("message_id", *OUTBOX_CONTENT)


def publish_outbox(spark: SparkSession, root: str, outbox_path: str) -> None:
    """Append this cycle's outgoing messages that the outbox lacks, under the
    same source keys as the jobs that write one channel each."""
    outcomes = mailjobs.triaged_mail(*[read_table(spark, root, t) for t in ("mail", "lexicon", "issue_snapshots")])
    changes = tickets.ticket_sync_from(read_table(spark, root, "issue_snapshots"), with_files=True)
    parts = [mailjobs.request_messages(mailjobs.requests_from(outcomes)),
             mailjobs.comment_messages(mailjobs.replies_from(outcomes)), tickets.change_messages(changes),
             runs.alert_messages(runs.run_alerts(spark, root)), chat.reply_messages(chat.chat_replies(spark, root))]
    keyed = [p.withColumn("source_key", F.col("source_key").cast("string")) for p in parts]
    out = keyed[0]
    for p in keyed[1:]:
        out = out.unionByName(p)
    outbox_write(out, outbox_path, key_col="source_key")


def ticket_notifications(spark: SparkSession, root: str, cc: str = tickets.DEFAULT_CC,
                         signature: str = "", digit_words=DIGIT_WORDS) -> DataFrame:
    """Chat posts and mails for tracker events.

    New tickets (keyed by their request id until the tracker assigns a key)
    give a chat post and a receipt mail; relayed comments give a chat post
    with the spelled-out ticket key; changed tickets give a mail with the
    refreshed record and its referenced attachments.
    """
    outcomes = mailjobs.triaged_mail(*[read_table(spark, root, t) for t in ("mail", "lexicon", "issue_snapshots")])
    requests = mailjobs.requests_from(outcomes).withColumn(
        "request_id", F.concat(F.lit("mail-"), F.col("mail_id").cast("string")))
    replies = mailjobs.replies_from(outcomes)
    changes = tickets.ticket_sync_from(read_table(spark, root, "issue_snapshots"), with_files=True)
    words = list(digit_words)
    new_post = _message(
        requests, "chat_post",
        body=F.concat(F.lit(NEW_TICKET_POST), spell_digits(F.col("request_id"), words), F.lit(": "),
                      F.coalesce(F.col("summary"), F.lit("")), F.lit("\n"),
                      F.coalesce(F.col("customer"), F.lit("None")), F.lit(" пишет: "),
                      F.coalesce(F.col("description"), F.lit("None"))))
    receipt = _message(
        requests, "mail", recipient=F.col("customer"), cc=F.lit(cc), subject=F.col("summary"),
        body=F.concat(F.lit(RECEIPT_TEXT), F.col("request_id"), F.lit("\n\n"), F.lit(signature)))
    comment_post = _message(
        replies, "chat_post",
        body=F.concat(F.col("body"), F.lit(COMMENT_POST_KEY),
                      spell_digits(F.col("ticket_key"), words)))
    record = tickets.change_mail_from(changes, cc, "")
    change_mail = _message(
        record, "mail", recipient=F.col("recipient"), cc=F.col("cc"), subject=F.col("subject"),
        body=F.concat(F.lit(CHANGE_TEXT), F.col("id"), F.lit("\n"), F.col("body"),
                      F.lit("\n\n"), F.lit(signature)),
        attachments=F.col("attachments"))
    tagged = [
        new_post.withColumn("event", F.lit("new_ticket")),
        receipt.withColumn("event", F.lit("new_ticket")),
        comment_post.withColumn("event", F.lit("comment")),
        change_mail.withColumn("event", F.lit("change")),
    ]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out.select("event", *OUTBOX_CONTENT)


MERGED_REQUESTS_SQL = f"""
SELECT 'mail' AS origin, name, customer, sent_on AS requested_at, mail_id AS source_id
FROM ({mailjobs.MAIL_REQUESTS_SQL})
UNION ALL SELECT 'chat', hit, CAST(NULL AS VARCHAR), sent_at, update_id
FROM ({chat.CLASSIFIED_SQL}) WHERE kind = 'queued'
UNION ALL SELECT 'due', task, CAST(NULL AS VARCHAR), instant, CAST(NULL AS BIGINT)
FROM ({runs.DUE_TASKS_SQL})
"""
