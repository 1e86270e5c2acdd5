"""Tracker jobs over landed issue snapshots: flattened records, open tickets,
change detection, the replayed ticket archive, referenced attachments,
change notice mails, the daily backlog and resolution times.

A key has a handful of snapshots; per-key logic uses aggregates
(``max_by``) or windows over key partitions, never a collected list.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.functions import text as TX
from switchyard.functions.text import RELAY_ACCOUNT_PREFIX, render_record, strip_markup
from switchyard.functions.timefn import hours_between, iso_date_prefix
from switchyard.operators.tables import read_current, upsert_by_key, upsert_rows
from switchyard.sources.tables import read_table

CLOSED = ("Done", "Закрыто")
# Statuses that end a ticket for the backlog count (closed, or cancelled).
BACKLOG_CLOSED = ("Done", "Закрыто", "Отменён")
# Status that closes a ticket for threading reply mail into it.
THREAD_CLOSED = ("Done",)

RECORD_COLUMNS = ("id", "issuetype", "status", "summary", "description", "created",
                  "resolutiondate", "assignee", "customer", "comments")

DEFAULT_CC = "reports-archive@corp.example"
PERIOD_START = dt.date(2026, 1, 1)
PERIOD_END = dt.date(2026, 3, 31)


def referenced_files(comments: Column, attachments: Column) -> Column:
    """Sorted distinct attachment names equal to some whole comment body once
    the markup characters are deleted (tagged or not)."""
    names = F.array_compact(F.transform(attachments, lambda a: a["filename"]))
    bodies = F.array_compact(F.transform(comments, lambda c: strip_markup(c["body"])))
    return F.array_sort(F.array_intersect(names, bodies))


def record_columns(relay_account_prefix: str = RELAY_ACCOUNT_PREFIX) -> list[Column]:
    """The ten-field ticket record of a raw snapshot row."""
    f = F.col("fields")
    return [
        F.col("key").alias("id"),
        f["issuetype"]["name"].alias("issuetype"),
        f["status"]["name"].alias("status"),
        f["summary"].alias("summary"),
        f["status"]["description"].alias("description"),
        iso_date_prefix(f["created"]).alias("created"),
        iso_date_prefix(f["resolutiondate"]).alias("resolutiondate"),
        f["assignee"].alias("assignee"),
        f["reporter"].alias("customer"),
        TX.comment_digest(F.col("comments"), relay_account_prefix).alias("comments"),
    ]


def snapshot_records(snapshots: DataFrame, with_files: bool = False,
                     relay_account_prefix: str = RELAY_ACCOUNT_PREFIX) -> DataFrame:
    """One record per distinct (key, fetched_at)."""
    extra = [referenced_files(F.col("comments"), F.col("attachments")).alias("files")] \
        if with_files else []
    return (snapshots.dropDuplicates(["key", "fetched_at"])
            .select(*record_columns(relay_account_prefix), "fetched_at", *extra))


def latest_snapshots(snapshots: DataFrame, *needed: str) -> DataFrame:
    """Each key's snapshot with the largest ``fetched_at`` (a partial
    aggregate: the shuffle carries one candidate per key and map task), of
    which only the ``needed`` columns are read."""
    cols = ["fetched_at", *needed]
    latest = snapshots.groupBy("key").agg(
        F.max_by(F.struct(*cols), F.col("fetched_at")).alias("s"))
    return latest.select("key", *[F.col(f"s.{c}").alias(c) for c in cols])


def is_open(status: Column, closed: Sequence[str]) -> Column:
    return status.isNotNull() & ~status.isin(list(closed))


def issue_fields(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_records(read_table(spark, root, "issue_snapshots"))


def comment_digest(spark: SparkSession, root: str) -> DataFrame:
    """Relayed-comment digest of each key's latest snapshot."""
    latest = latest_snapshots(read_table(spark, root, "issue_snapshots"), "comments")
    return latest.select(F.col("key").alias("id"),
                         TX.comment_digest(F.col("comments")).alias("comments"))


def open_tickets_from(snapshots: DataFrame, closed: Sequence[str] = CLOSED) -> DataFrame:
    latest = latest_snapshots(snapshots, "fields", "comments").select(*record_columns())
    return latest.where(is_open(F.col("status"), closed))


def open_tickets(spark: SparkSession, root: str, closed: Sequence[str] = CLOSED) -> DataFrame:
    """Each key's latest record unless its status is closed or missing."""
    return open_tickets_from(read_table(spark, root, "issue_snapshots"), closed)


def _changed(old: str, new: str) -> Column:
    return (~F.col(f"{old}.resolutiondate").eqNullSafe(F.col(f"{new}.resolutiondate"))
            | ~F.col(f"{old}.comments").eqNullSafe(F.col(f"{new}.comments")))


def ticket_sync_from(snapshots: DataFrame, closed: Sequence[str] = CLOSED,
                     with_files: bool = False) -> DataFrame:
    """Changed open tickets at the latest poll, as refreshed records.

    The archived record is the key's second-latest snapshot, the current one
    its latest; ``row_number() <= 2`` lets Spark keep two rows per key before
    the window's shuffle.
    """
    recs = snapshot_records(snapshots, with_files)
    rec_cols = [c for c in recs.columns if c not in ("id",)]
    ranked = recs.withColumn("rn", F.row_number().over(
        Window.partitionBy("id").orderBy(F.col("fetched_at").desc()))).where(F.col("rn") <= 2)
    pair = ranked.groupBy("id").agg(
        F.max(F.when(F.col("rn") == 1, F.struct(*rec_cols))).alias("cur"),
        F.max(F.when(F.col("rn") == 2, F.struct(*rec_cols))).alias("old"))
    changed = (pair.where(F.col("old").isNotNull()
                          & is_open(F.col("old.status"), closed) & _changed("old", "cur")))
    cols = []
    for c in RECORD_COLUMNS:
        cols.append(F.col("id") if c == "id" else
                    F.col("old.customer").alias("customer") if c == "customer" else
                    F.col(f"cur.{c}").alias(c))
    if with_files:
        cols += [F.col("cur.files").alias("files"), F.col("cur.fetched_at").alias("fetched_at")]
    return changed.select(*cols)


def ticket_sync(spark: SparkSession, root: str, closed: Sequence[str] = CLOSED) -> DataFrame:
    return ticket_sync_from(read_table(spark, root, "issue_snapshots"), closed)


def apply_sync(archive: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changed records into the ticket archive by id."""
    return upsert_by_key(archive, changes.select(*RECORD_COLUMNS), "id")


def archive_changes(archive: DataFrame, current: DataFrame,
                    closed: Sequence[str] = CLOSED) -> DataFrame:
    """Open archived tickets whose current record changed (resolution date or
    digest), as refreshed records keeping the archived customer."""
    pair = archive.alias("old").join(current.alias("cur"), "id", "inner")
    changed = pair.where(is_open(F.col("old.status"), closed) & _changed("old", "cur"))
    return changed.select(*[F.col("id") if c == "id" else
                            F.col("old.customer").alias("customer") if c == "customer" else
                            F.col(f"cur.{c}").alias(c) for c in RECORD_COLUMNS])


def sync_archive(spark: SparkSession, root: str, archive_dir: str,
                 closed: Sequence[str] = CLOSED) -> DataFrame:
    """Bring the stored ticket archive up to the latest snapshots.

    New tickets are inserted and changed open tickets replaced, as a new
    archive version of which only these rows are written.  Returns the changes
    found, so a second run on the same snapshots returns none.
    """
    current = latest_snapshots(read_table(spark, root, "issue_snapshots"), "fields", "comments").select(*record_columns())
    archive = read_current(spark, archive_dir)
    if archive is None:
        upsert_rows(current, archive_dir, ["id"])
        return current.where(F.lit(False))
    archive = archive.select(*RECORD_COLUMNS)
    changes = archive_changes(archive, current, closed)
    new = current.join(archive.select("id"), "id", "left_anti")
    upsert_rows(changes.unionByName(new), archive_dir, ["id"])
    return changes


def replay_steps(recs: DataFrame, archive: DataFrame | None = None,
                 closed: Sequence[str] = CLOSED) -> DataFrame:
    """The records that each key's archived record goes through when ``recs``
    apply in fetch order, numbered by ``changes``.

    ``archive`` holds records with their ``changes`` so far and ``seen_at``, the last
    poll they know; snapshots up to it are ignored.  Without it, a key's first
    snapshot inserts its record.

    While the archived record is open, a snapshot replaces it exactly when its
    resolution date or digest differs from the previous snapshot's (they equal
    the archived ones until a replacement).  The first replacement candidate
    with a closed or missing status freezes the archive.  So windows per
    key find the applied snapshots without a sequential loop.
    """
    rows = recs.withColumn("changes", F.lit(None).cast("int"))
    if archive is not None:
        old = archive.join(recs.select("id").distinct(), "id", "left_semi").withColumnRenamed("seen_at", "fetched_at")
        rows = rows.unionByName(old, allowMissingColumns=True)
    key = Window.partitionBy("id")
    w = key.orderBy("fetched_at")
    stored = F.col("changes").isNotNull()
    known = F.max(F.when(stored, F.col("fetched_at"))).over(key)
    rows = rows.withColumn("known", known).where(stored | F.col("known").isNull() | (F.col("fetched_at") > F.col("known")))
    cand = (F.col("rn") == 1) \
        | ~F.col("resolutiondate").eqNullSafe(F.lag("resolutiondate").over(w)) \
        | ~F.col("comments").eqNullSafe(F.lag("comments").over(w))
    marked = (rows.withColumn("rn", F.row_number().over(w))
              .withColumn("cand", cand)
              .withColumn("closes", F.col("cand") & ~is_open(F.col("status"), closed))
              .withColumn("seen_at", F.max("fetched_at").over(key))
              .withColumn("customer", F.first("customer").over(w))
              .withColumn("before", F.coalesce(F.first("changes").over(w), F.lit(0))))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    applied = (marked.withColumn("closed_before",
                                 F.coalesce(F.sum(F.col("closes").cast("int")).over(before), F.lit(0)))
               .where(F.col("cand") & (F.col("closed_before") == 0)))
    return (applied.withColumn("changes", (F.col("before") + F.row_number().over(w) - 1).cast("int"))
            .withColumn("replaces", F.col("rn") > 1)
            .drop("rn", "known", "cand", "closes", "before", "closed_before"))


def archive_replay_from(recs: DataFrame, closed: Sequence[str] = CLOSED) -> DataFrame:
    """Replay each key's snapshots in fetch order into an empty archive."""
    return last_steps(replay_steps(recs, closed=closed)).drop("seen_at")


def last_steps(steps: DataFrame) -> DataFrame:
    """Each key's archived record after its last step."""
    values = [*[c for c in RECORD_COLUMNS if c != "id"], "changes", "seen_at", F.col("fetched_at").alias("applied_at")]
    return steps.groupBy("id").agg(F.max_by(F.struct(*values), F.col("changes")).alias("r")).select("id", "r.*")


def ticket_archive_replay(spark: SparkSession, root: str,
                          closed: Sequence[str] = CLOSED) -> DataFrame:
    recs = snapshot_records(read_table(spark, root, "issue_snapshots"))
    return archive_replay_from(recs, closed).drop("applied_at")


def referenced_attachments(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_snapshots(read_table(spark, root, "issue_snapshots"), "comments", "attachments")
    return latest.select(F.col("key").alias("id"),
                         F.explode(referenced_files(F.col("comments"), F.col("attachments")))
                         .alias("filename"))


def change_mail_from(changes: DataFrame, cc: str = DEFAULT_CC, signature: str = "",
                     extra: Sequence[str] = ()) -> DataFrame:
    """Change notice mails from refreshed records carrying ``files``, with the
    ``extra`` columns of the records."""
    body = F.concat(render_record([(c, F.col(c)) for c in RECORD_COLUMNS]), F.lit(signature))
    return changes.select(
        "id", F.col("customer").alias("recipient"), F.lit(cc).alias("cc"),
        F.col("summary").alias("subject"), body.alias("body"),
        F.coalesce(F.col("files"), F.array().cast("array<string>")).alias("attachments"), *extra)


def change_messages(changes: DataFrame, cc: str = DEFAULT_CC) -> DataFrame:
    """Outbox rows of change notices, keyed by the ticket and the poll that
    showed the change, so a ticket that returns to an earlier state is
    announced again."""
    return change_mail_from(changes, cc, extra=("fetched_at",)).select(
        F.lit("mail").alias("channel"), "recipient", "cc", "subject", "body", "attachments",
        F.concat_ws("|", "id", F.col("fetched_at").cast("string")).alias("source_key"))


def ticket_change_mail(spark: SparkSession, root: str, cc: str = DEFAULT_CC,
                       signature: str = "") -> DataFrame:
    changes = ticket_sync_from(read_table(spark, root, "issue_snapshots"), with_files=True)
    return change_mail_from(changes, cc, signature)


def ticket_backlog_daily(spark: SparkSession, root: str, first: dt.date = PERIOD_START,
                         last: dt.date = PERIOD_END,
                         closed: Sequence[str] = BACKLOG_CLOSED) -> DataFrame:
    """Open backlog at each day's end and tickets created that day.

    A snapshot is in effect at the end of every day from its fetch date up to
    the day before the next snapshot's fetch date.  Open snapshots add +1 on
    their first day and -1 after their last; a running sum over the date
    spine gives the backlog without pairing keys with days.
    """
    snaps = (read_table(spark, root, "issue_snapshots")
             .select("key", "fetched_at", F.col("fields.status.name").alias("status"))
             .dropDuplicates(["key", "fetched_at"]))
    w = Window.partitionBy("key").orderBy("fetched_at")
    spans = (snaps.withColumn("nxt", F.lead("fetched_at").over(w))
             .where(is_open(F.col("status"), closed))
             .select(F.greatest(F.to_date("fetched_at"), F.lit(first)).alias("d0"),
                     F.when(F.col("nxt").isNull(), F.lit(last))
                     .otherwise(F.least(F.date_sub(F.to_date("nxt"), 1), F.lit(last))).alias("d1"))
             .where(F.col("d0") <= F.col("d1")))
    deltas = (spans.select(F.col("d0").alias("date"), F.lit(1).alias("delta"))
              .unionByName(spans.where(F.col("d1") < F.lit(last))
                           .select(F.date_add("d1", 1).alias("date"), F.lit(-1).alias("delta")))
              .groupBy("date").agg(F.sum("delta").alias("delta")))
    dated = read_table(spark, root, "issue_snapshots").withColumn("fields", F.struct("fields.created"))
    latest = latest_snapshots(dated, "fields")
    created = (latest.select(iso_date_prefix(F.col("fields.created")).alias("date"))
               .groupBy("date").agg(F.count(F.lit(1)).alias("created_tickets")))
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (spine.join(deltas, "date", "left").join(created, "date", "left")
            .withColumn("open_tickets",
                        F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("bigint")))
    return days.select("date", "open_tickets",
                       F.coalesce(F.col("created_tickets"), F.lit(0)).alias("created_tickets"))


def ticket_status_durations(spark: SparkSession, root: str) -> DataFrame:
    """Time tickets spend in each status, from consecutive polls: a snapshot's
    status holds until the key's next snapshot (the latest has no end yet)."""
    snaps = (read_table(spark, root, "issue_snapshots")
             .select("key", "fetched_at", F.col("fields.status.name").alias("status"))
             .dropDuplicates(["key", "fetched_at"]))
    w = Window.partitionBy("key").orderBy("fetched_at")
    spans = (snaps.withColumn("nxt", F.lead("fetched_at").over(w))
             .where(F.col("nxt").isNotNull())
             .withColumn("hours", hours_between(F.col("fetched_at"), F.col("nxt"))))
    return spans.groupBy("status").agg(
        F.countDistinct("key").alias("tickets"), F.count(F.lit(1)).alias("spans"),
        F.sum("hours").alias("total_hours"), F.avg("hours").alias("avg_hours"))


def ticket_resolution_times(spark: SparkSession, root: str) -> DataFrame:
    dated = read_table(spark, root, "issue_snapshots").withColumn(
        "fields", F.struct("fields.issuetype", "fields.created", "fields.resolutiondate"))
    latest = latest_snapshots(dated, "fields")
    recs = latest.select(F.col("fields.issuetype.name").alias("issuetype"),
                         iso_date_prefix(F.col("fields.created")).alias("created"),
                         iso_date_prefix(F.col("fields.resolutiondate")).alias("resolved"))
    done = recs.where(F.col("created").isNotNull() & F.col("resolved").isNotNull())
    days = F.datediff("resolved", "created")
    return done.groupBy("issuetype", F.trunc("created", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("resolved"), F.avg(days).alias("avg_days"),
        F.max(days).cast("int").alias("max_days"))


_RECORD_SQL = """key AS id, fields.issuetype.name AS issuetype, fields.status.name AS status,
  fields.summary AS summary, fields.status.description AS description,
  TRY_CAST(substr(fields.created, 1, 10) AS DATE) AS created,
  TRY_CAST(substr(fields.resolutiondate, 1, 10) AS DATE) AS resolutiondate,
  fields.assignee AS assignee, fields.reporter AS customer,
  replace(COALESCE(array_to_string(list_transform(list_filter(comments,
      lambda c: contains(c.body, '#S')), lambda c: COALESCE(c.author, 'None') || ': ' || c.body || chr(10)), ''), ''),
    'Служебная учётка: Пользователь пишет', 'Пользователь пишет') AS comments"""

_LATEST_SQL = """(SELECT * FROM issue_snapshots
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC) = 1)"""

_DISTINCT_SQL = """(SELECT * FROM issue_snapshots
  QUALIFY row_number() OVER (PARTITION BY key, fetched_at) = 1)"""

ISSUE_FIELDS_SQL = f"SELECT {_RECORD_SQL}, fetched_at FROM {_DISTINCT_SQL}"

COMMENT_DIGEST_SQL = f"SELECT id, comments FROM (SELECT {_RECORD_SQL} FROM {_LATEST_SQL})"

OPEN_TICKETS_SQL = f"""SELECT * FROM (SELECT {_RECORD_SQL} FROM {_LATEST_SQL})
WHERE status IS NOT NULL AND status NOT IN ('Done', 'Закрыто')"""

TICKET_SYNC_SQL = f"""
WITH r AS (SELECT {_RECORD_SQL}, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC) AS rn
           FROM {_DISTINCT_SQL}),
c AS (SELECT * FROM r WHERE rn = 1), o AS (SELECT * FROM r WHERE rn = 2)
SELECT c.id, c.issuetype, c.status, c.summary, c.description, c.created, c.resolutiondate,
  c.assignee, o.customer, c.comments
FROM c JOIN o USING (id)
WHERE o.status IS NOT NULL AND o.status NOT IN ('Done', 'Закрыто')
  AND (o.resolutiondate IS DISTINCT FROM c.resolutiondate OR o.comments IS DISTINCT FROM c.comments)
"""

def _render_sql(cols) -> str:
    parts = [f"'{c}: ' || COALESCE(replace(CAST({c} AS VARCHAR), '#S', ''), 'None') || chr(10)"
             for c in cols]
    return " || ".join(parts)


TICKET_CHANGE_MAIL_SQL = f"""
WITH s AS ({TICKET_SYNC_SQL}),
a AS (SELECT key AS id, list_sort(list_distinct(list_filter(
        list_transform(attachments, lambda x: x.filename),
        lambda f: f IS NOT NULL AND list_contains(
          list_transform(comments, lambda c: translate(c.body, '[]!^', '')), f)))) AS files
      FROM {_LATEST_SQL})
SELECT s.id, s.customer AS recipient, 'reports-archive@corp.example' AS cc, s.summary AS subject,
  {_render_sql(RECORD_COLUMNS)} AS body, COALESCE(a.files, []) AS attachments
FROM s LEFT JOIN a USING (id)
"""

def _replay_sql() -> str:
    fields = [c for c in RECORD_COLUMNS if c not in ("id", "customer")]
    repl = ("(f.status IS NOT NULL AND f.status NOT IN ('Done', 'Закрыто') AND "
            "(f.resolutiondate IS DISTINCT FROM n.resolutiondate "
            "OR f.comments IS DISTINCT FROM n.comments))")
    step = ", ".join(f"CASE WHEN {repl} THEN n.{c} ELSE f.{c} END" for c in fields)
    return f"""
WITH RECURSIVE r AS (SELECT {_RECORD_SQL}, fetched_at,
        row_number() OVER (PARTITION BY key ORDER BY fetched_at) AS rn FROM {_DISTINCT_SQL}),
f(id, rn, {", ".join(fields)}, customer, changes) AS (
  SELECT id, rn, {", ".join(fields)}, customer, 0 FROM r WHERE rn = 1
  UNION ALL
  SELECT f.id, n.rn, {step}, f.customer, f.changes + CAST({repl} AS INTEGER)
  FROM f JOIN r n ON n.id = f.id AND n.rn = f.rn + 1)
SELECT {", ".join(RECORD_COLUMNS)}, CAST(changes AS INTEGER) AS changes FROM f
QUALIFY rn = max(rn) OVER (PARTITION BY id)
"""


TICKET_ARCHIVE_REPLAY_SQL = _replay_sql()

REFERENCED_ATTACHMENTS_SQL = f"""
SELECT DISTINCT key AS id, a.filename FROM (SELECT key, UNNEST(attachments) AS a, comments FROM {_LATEST_SQL})
WHERE list_contains(list_transform(comments, lambda c: translate(c.body, '[]!^', '')), a.filename)
"""

TICKET_RESOLUTION_TIMES_SQL = f"""
WITH r AS (SELECT fields.issuetype.name AS issuetype,
             TRY_CAST(substr(fields.created, 1, 10) AS DATE) AS created,
             TRY_CAST(substr(fields.resolutiondate, 1, 10) AS DATE) AS resolved FROM {_LATEST_SQL})
SELECT issuetype, CAST(date_trunc('month', created) AS DATE) AS month, COUNT(*) AS resolved,
  AVG(resolved - created) AS avg_days, CAST(MAX(resolved - created) AS INTEGER) AS max_days
FROM r WHERE created IS NOT NULL AND resolved IS NOT NULL GROUP BY ALL
"""

TICKET_STATUS_DURATIONS_SQL = """
WITH s AS (SELECT DISTINCT key, fetched_at, fields.status.name AS status FROM issue_snapshots),
p AS (SELECT key, status, (epoch_us(LEAD(fetched_at) OVER (PARTITION BY key ORDER BY fetched_at))
        - epoch_us(fetched_at)) / 3600000000.0 AS hours FROM s)
SELECT status, COUNT(DISTINCT key) AS tickets, COUNT(*) AS spans, SUM(hours) AS total_hours,
  AVG(hours) AS avg_hours
FROM p WHERE hours IS NOT NULL GROUP BY ALL
"""

TICKET_BACKLOG_DAILY_SQL = """
WITH s AS (SELECT DISTINCT key, fetched_at, fields.status.name AS status FROM issue_snapshots),
days AS (SELECT CAST(UNNEST(generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS d),
eod AS (SELECT days.d, s.key, arg_max(s.status, s.fetched_at) AS status, COUNT(*) AS n
        FROM days JOIN s ON s.fetched_at < CAST(days.d + 1 AS TIMESTAMP) GROUP BY ALL),
o AS (SELECT d, COUNT(*) FILTER (WHERE status IS NOT NULL
        AND status NOT IN ('Done', 'Закрыто', 'Отменён')) AS open_tickets FROM eod GROUP BY d),
l AS (SELECT TRY_CAST(substr(fields.created, 1, 10) AS DATE) AS created FROM issue_snapshots
      QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC) = 1),
c AS (SELECT created AS d, COUNT(*) AS created_tickets FROM l GROUP BY ALL)
SELECT days.d AS date, COALESCE(o.open_tickets, 0) AS open_tickets,
  COALESCE(c.created_tickets, 0) AS created_tickets
FROM days LEFT JOIN o USING (d) LEFT JOIN c USING (d)
"""
