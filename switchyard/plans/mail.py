"""Service-mailbox jobs: keyword scoring, triage into tickets and comments,
report routing and sender statistics.

Triage gives each mail one outcome, tested in order: untrusted sender, not
addressed to the service mailbox, ignored sender, reply to an open ticket
(comment), score at or above the threshold (new ticket), else low score.
Only mail reaching the score test is tokenized, and a lexicon of ordinary size
scores it in its own row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.arith import contains_any
from switchyard.functions.text import normalize_subject, relay_comment, resolve_sender, tokenize
from switchyard.operators.tables import outbox_write
from switchyard.plans.tickets import THREAD_CLOSED, is_open, latest_snapshots
from switchyard.sources.landed import mail_from_lines
from switchyard.sources.tables import read_table

# Sender address fragments trusted for triage and for report routing.
DEFAULT_ALLOW = ("@corp.example", "@ops.example.net", "@cc-partner.example")
DEFAULT_MAILBOX = "servicedesk@cc-partner.example"
DEFAULT_IGNORED = ("monitoring@ops.example.net",)
DEFAULT_MINIMUM = 12

# New tickets raised from mail go to this project with this issue type.
TICKET_PROJECT = "BI"
TICKET_ISSUETYPE = "Задача"

DEFAULT_REPORT_FOLDER = "Inbox/Отчёты"
# Report routes: (priority, subject pattern, handler); the lowest priority wins.
DEFAULT_ROUTES = ((1, "отчёт", "send_report"), (2, "выгрузка", "run_export"),
                  (3, "report", "send_report"))

OUTCOME_COLUMNS = ("mail_id", "sender", "subj", "outcome", "ticket_key", "score")
# Most lexicon words that mail is scored with row by row.
WORDS_IN_ROW = 500
OUTCOMES = ("untrusted", "not_addressed", "ignored", "comment", "new_ticket", "low_score")


def with_sender(mail: DataFrame) -> DataFrame:
    return mail.withColumn("sender", resolve_sender(
        F.col("sender_type"), F.col("sender_smtp"), F.col("sender_address")))


def mail_scan(spark: SparkSession, root: str) -> DataFrame:
    """The mail table read from landed JSON lines."""
    return mail_from_lines(read_table(spark, root, "mail_lines"))


def effective_lexicon_from(lexicon: DataFrame) -> DataFrame:
    """One weight per distinct text: the row loaded last (largest seq) wins."""
    return lexicon.groupBy("text").agg(F.max_by("score", "seq").alias("score"))


def effective_lexicon(spark: SparkSession, root: str) -> DataFrame:
    return effective_lexicon_from(read_table(spark, root, "lexicon"))


def with_score(mail: DataFrame, lexicon: DataFrame, in_row: int = WORDS_IN_ROW) -> DataFrame:
    """``mail`` with its keyword ``score``: the sum of lexicon weights over body tokens.

    Repeated tokens count each time, unknown tokens weigh 0 and a NULL body
    scores 0.  A lexicon of up to ``in_row`` words becomes a map that each
    mail is scored with where it is read.  Tokens meet a larger one in a join.
    """
    lex = effective_lexicon_from(lexicon)
    words = lex.limit(in_row + 1).collect()
    if len(words) > in_row:
        tokens = mail.select("mail_id", F.explode(tokenize(F.col("body"))).alias("text"))
        scores = tokens.join(lex, "text").groupBy("mail_id").agg(F.sum("score").alias("score"))
        scored = mail.join(scores, "mail_id", "left")
    elif words:
        weights = F.map_from_arrays(F.lit([w.text for w in words]), F.lit([w.score for w in words]))
        scored = mail.withColumn("score", F.aggregate(
            tokenize(F.col("body")), F.lit(0).cast("long"), lambda total, t: total + F.coalesce(F.try_element_at(weights, t), F.lit(0))))
    else:
        scored = mail.withColumn("score", F.lit(0))
    return scored.withColumn("score", F.coalesce("score", F.lit(0)).cast("int"))


def keyword_score(spark: SparkSession, root: str) -> DataFrame:
    return with_score(read_table(spark, root, "mail"), read_table(spark, root, "lexicon")).select("mail_id", "score")


def thread_targets(snapshots: DataFrame, closed: Sequence[str] = THREAD_CLOSED) -> DataFrame:
    """Open ticket per summary for threading replies: the key with the
    smallest number among each summary's open tickets; keys without a number
    come last, in the order of their text."""
    latest = latest_snapshots(snapshots.withColumn("fields", F.struct("fields.status", "fields.summary")), "fields")
    open_ = latest.where(is_open(F.col("fields.status.name"), closed)).select(
        F.col("fields.summary").alias("summary"), "key",
        F.regexp_extract("key", r"SD-(\d+)", 1).try_cast("bigint").alias("num"))
    return (open_.where(F.col("summary").isNotNull())
            .groupBy("summary").agg(F.min_by("key", F.struct(F.col("num").isNull(), "num", "key")).alias("ticket_key")))


def triage_from(mail: DataFrame, lexicon: DataFrame, snapshots: DataFrame,
                allow: Sequence[str] = DEFAULT_ALLOW, mailbox: str = DEFAULT_MAILBOX,
                ignored: Sequence[str] = DEFAULT_IGNORED,
                minimum: int = DEFAULT_MINIMUM, exact_domain: bool = False) -> DataFrame:
    """One outcome row per mail: mail_id, sender, subj, outcome, ticket_key, score."""
    return triaged_mail(mail, lexicon, snapshots, allow, mailbox, ignored, minimum, exact_domain).select(*OUTCOME_COLUMNS)


def triaged_mail(mail: DataFrame, lexicon: DataFrame, snapshots: DataFrame,
                 allow: Sequence[str] = DEFAULT_ALLOW, mailbox: str = DEFAULT_MAILBOX,
                 ignored: Sequence[str] = DEFAULT_IGNORED,
                 minimum: int = DEFAULT_MINIMUM, exact_domain: bool = False) -> DataFrame:
    """The outcome row of each mail with its ``subject`` and ``body``.

    A single pass over the mail: the early outcomes are column tests, and only
    mail that reaches the score test is tokenized.
    """
    m = (with_sender(mail)
         .select("mail_id", "sender", "to", "subject", "body",
                 normalize_subject(F.col("subject"), passes=2).alias("subj")))
    targets = thread_targets(snapshots)
    m = m.join(targets, m["subj"] == targets["summary"], "left").drop("summary")
    early = (F.when(~contains_any(F.col("sender"), allow, exact_domain), F.lit("untrusted"))
             .when(~F.coalesce(F.col("to").contains(mailbox), F.lit(False)), F.lit("not_addressed"))
             .when(F.coalesce(F.col("sender").isin(list(ignored)), F.lit(False)), F.lit("ignored"))
             .when(F.col("ticket_key").isNotNull(), F.lit("comment")))
    m = (m.withColumn("early", early)
         .withColumn("ticket_key", F.when(F.col("early") == "comment", F.col("ticket_key")))
         .withColumn("text", F.col("body"))
         .withColumn("body", F.when(F.col("early").isNull(), F.col("body"))))
    score = F.when(F.col("early").isNull(), F.col("score"))
    outcome = F.coalesce(F.col("early"), F.when(F.col("score") >= minimum, F.lit("new_ticket"))
                         .otherwise(F.lit("low_score")))
    return with_score(m, lexicon).select(
        "mail_id", "sender", "subj", outcome.alias("outcome"), "ticket_key", score.alias("score"),
        "subject", F.col("text").alias("body"))


def _triaged(spark: SparkSession, root: str, **params) -> DataFrame:
    return triaged_mail(read_table(spark, root, "mail"), read_table(spark, root, "lexicon"),
                        read_table(spark, root, "issue_snapshots"), **params)


def mail_triage(spark: SparkSession, root: str, allow=DEFAULT_ALLOW, mailbox=DEFAULT_MAILBOX,
                ignored=DEFAULT_IGNORED, minimum=DEFAULT_MINIMUM,
                exact_domain: bool = False) -> DataFrame:
    """Triage outcome of every landed mail."""
    return _triaged(spark, root, allow=allow, mailbox=mailbox, ignored=ignored, minimum=minimum,
                    exact_domain=exact_domain).select(*OUTCOME_COLUMNS)


def _with_texts(outcomes: DataFrame, mail: DataFrame | None) -> DataFrame:
    return outcomes if mail is None else outcomes.join(mail.select("mail_id", "subject", "body"), "mail_id")


def requests_from(outcomes: DataFrame, mail: DataFrame | None = None) -> DataFrame:
    """New-ticket requests: subject without reply prefixes (one pass), the
    full body, a fixed project and issue type, the sender as customer.

    Texts come with ``outcomes``, or from ``mail`` if those are bare outcome rows."""
    return _with_texts(outcomes.where(F.col("outcome") == "new_ticket"), mail).select(
        "mail_id", normalize_subject(F.col("subject")).alias("summary"),
        F.col("body").alias("description"), F.lit(TICKET_PROJECT).alias("project"),
        F.lit(TICKET_ISSUETYPE).alias("issuetype"), F.col("sender").alias("customer"))


def ticket_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests_from(_triaged(spark, root))


def replies_from(outcomes: DataFrame, mail: DataFrame | None = None) -> DataFrame:
    """Comments for reply mail: relay prefix plus the body up to its sign-off."""
    return _with_texts(outcomes.where(F.col("outcome") == "comment"), mail).select(
        "mail_id", "ticket_key", relay_comment(F.col("body")).alias("body"))


def thread_replies(spark: SparkSession, root: str) -> DataFrame:
    return replies_from(_triaged(spark, root))


def request_messages(requests: DataFrame) -> DataFrame:
    """New-issue outbox rows, keyed by the mail they came from."""
    return requests.select(
        F.lit("new_issue").alias("channel"), F.lit(None).cast("string").alias("recipient"),
        F.lit(None).cast("string").alias("cc"), F.col("summary").alias("subject"),
        F.col("description").alias("body"), F.array().cast("array<string>").alias("attachments"),
        F.col("mail_id").alias("source_key"))


def comment_messages(replies: DataFrame) -> DataFrame:
    """Issue-comment outbox rows, keyed by the mail they came from."""
    return replies.select(
        F.lit("issue_comment").alias("channel"), F.col("ticket_key").alias("recipient"),
        F.lit(None).cast("string").alias("cc"), F.lit(None).cast("string").alias("subject"),
        "body", F.array().cast("array<string>").alias("attachments"),
        F.col("mail_id").alias("source_key"))


def publish_triage(outcomes: DataFrame, mail: DataFrame, outcome_path: str,
                   outbox_path: str, version: int | None = None) -> None:
    """Write one outcome row per mail and the ticket requests and comments to
    the outbox.  Input mail is never deleted."""
    from switchyard.operators.tables import publish_version

    publish_version(outcomes, outcome_path, version)
    outbox_write(request_messages(requests_from(outcomes, mail))
                 .unionByName(comment_messages(replies_from(outcomes, mail))), outbox_path,
                 key_col="source_key")


def route_requests_from(mail: DataFrame, folder: str = DEFAULT_REPORT_FOLDER,
                        routes=DEFAULT_ROUTES, allow: Sequence[str] = DEFAULT_ALLOW) -> DataFrame:
    """Report mail routed to handlers by the first subject pattern it holds."""
    ordered = sorted(routes, key=lambda r: r[0])
    subject = F.lower(F.col("subject"))
    pattern = F.lit(None).cast("string")
    handler = F.lit(None).cast("string")
    for _, pat, hnd in reversed(ordered):
        hit = F.coalesce(subject.contains(pat), F.lit(False))
        pattern = F.when(hit, F.lit(pat)).otherwise(pattern)
        handler = F.when(hit, F.lit(hnd)).otherwise(handler)
    kept = with_sender(mail).where(
        (F.col("folder") == folder) & contains_any(F.col("sender_address"), allow))
    return (kept.select("mail_id", pattern.alias("name"), handler.alias("handler"),
                        F.col("sender").alias("customer"), "subject", "attachments", "body",
                        "sent_on")
            .where(F.col("name").isNotNull()))


def mail_requests(spark: SparkSession, root: str) -> DataFrame:
    return route_requests_from(read_table(spark, root, "mail"))


def sender_triage_summary(spark: SparkSession, root: str) -> DataFrame:
    outcomes = _triaged(spark, root)
    return outcomes.groupBy("sender").agg(
        F.count(F.lit(1)).alias("mails"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])


def latest_mail_per_sender(spark: SparkSession, root: str) -> DataFrame:
    """Most recent mail per sender by sent time, ties to the larger mail id."""
    mail = with_sender(read_table(spark, root, "mail")).where(F.col("sender").isNotNull())
    latest = mail.groupBy("sender").agg(F.max_by(
        F.struct("mail_id", "sent_on", "subject"), F.struct("sent_on", "mail_id")).alias("m"))
    return latest.select("sender", "m.mail_id", "m.sent_on", "m.subject")


def approx_daily_distinct_senders(spark: SparkSession, root: str,
                                  rsd: float | None = None) -> DataFrame:
    """Mail per day (exact) and distinct senders per day.

    By default the sender count is exact through two aggregates: (day,
    sender) pairs first, then days; both are partial aggregates, so a sender
    with a large share of the mail collapses on the map side.  With ``rsd``
    the count is a HyperLogLog++ sketch of that relative standard deviation
    instead (bounded memory per day; small days may then be off by one).
    """
    mail = with_sender(read_table(spark, root, "mail")).withColumn("date", F.to_date("sent_on"))
    if rsd is not None:
        return mail.groupBy("date").agg(F.count(F.lit(1)).alias("mails"),
                                        F.approx_count_distinct("sender", rsd).alias("senders"))
    pairs = mail.groupBy("date", "sender").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("date").agg(F.sum("n").cast("bigint").alias("mails"),
                                     F.count("sender").alias("senders"))


def ticket_mail_activity(spark: SparkSession, root: str) -> DataFrame:
    outcomes = _triaged(spark, root).where(F.col("outcome") == "comment")
    mail = read_table(spark, root, "mail").select("mail_id", "sent_on")
    return outcomes.join(mail, "mail_id").groupBy("ticket_key").agg(
        F.count(F.lit(1)).alias("replies"), F.countDistinct("sender").alias("distinct_senders"),
        F.min("sent_on").alias("first_reply"), F.max("sent_on").alias("last_reply"))


def _strip_sql(expr: str, passes: int) -> str:
    for _ in range(passes):
        for prefix in ("FW: ", "FW:", "RE: ", "RE:"):
            expr = f"replace({expr}, '{prefix}', '')"
    return expr


MAIL_SCAN_SQL = """
WITH v AS (SELECT * FROM mail_lines WHERE json_valid(line)),
c AS (SELECT * FROM v WHERE json_type(line) = 'OBJECT' AND json_type(line, '$.mail_id') IN ('UBIGINT', 'BIGINT')
  QUALIFY row_number() OVER (PARTITION BY CAST(line->>'$.mail_id' AS BIGINT) ORDER BY line_id DESC) = 1)
SELECT CAST(line->>'$.mail_id' AS BIGINT) AS mail_id, folder, line->>'$.sender_type' AS sender_type,
  line->>'$.sender_address' AS sender_address, line->>'$.sender_smtp' AS sender_smtp, line->>'$.to' AS "to",
  line->>'$.subject' AS subject, line->>'$.body' AS body,
  CASE WHEN regexp_full_match(line->>'$.sent_on', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(line->>'$.sent_on', '%Y-%m-%dT%H:%M:%S') END AS sent_on,
  CAST(json_extract(line, '$.attachments') AS VARCHAR[]) AS attachments
FROM c
"""

_SENDER_SQL = "CASE WHEN sender_type = 'EX' THEN sender_smtp ELSE sender_address END"

_TRIAGE_SQL = f"""
  WITH lex AS (SELECT text, arg_max(score, seq) AS score FROM lexicon GROUP BY text),
  snap AS (SELECT key, fields FROM issue_snapshots
           QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC) = 1),
  o AS (SELECT fields.summary AS summary,
          arg_min(key, TRY_CAST(regexp_extract(key, 'SD-(\\d+)', 1) AS BIGINT)) AS ticket_key
        FROM snap WHERE fields.status.name <> 'Done' AND fields.summary IS NOT NULL GROUP BY ALL),
  m AS (SELECT mail_id, {_SENDER_SQL} AS sender, "to", body, {_strip_sql('subject', 2)} AS subj
        FROM mail),
  t AS (SELECT mail_id, UNNEST(string_split(replace(split_part(lower(body), 'с уважением', 1),
          '_x000d_', ''), ' ')) AS tok FROM m),
  s AS (SELECT mail_id, CAST(SUM(COALESCE(lex.score, 0)) AS INTEGER) AS score
        FROM t LEFT JOIN lex ON translate(t.tok, chr(10) || '.,', '') = lex.text GROUP BY ALL),
  x AS (SELECT m.mail_id, m.sender, m.subj, o.ticket_key, COALESCE(s.score, 0) AS score,
          CASE WHEN m.sender IS NULL OR NOT (contains(m.sender, '@corp.example')
                 OR contains(m.sender, '@ops.example.net') OR contains(m.sender, '@cc-partner.example'))
               THEN 'untrusted'
               WHEN m."to" IS NULL OR NOT contains(m."to", 'servicedesk@cc-partner.example')
               THEN 'not_addressed'
               WHEN m.sender = 'monitoring@ops.example.net' THEN 'ignored'
               WHEN o.ticket_key IS NOT NULL THEN 'comment'
               WHEN COALESCE(s.score, 0) >= 12 THEN 'new_ticket' ELSE 'low_score' END AS outcome
        FROM m LEFT JOIN o ON m.subj = o.summary LEFT JOIN s USING (mail_id))
  SELECT mail_id, sender, subj, outcome, CASE WHEN outcome = 'comment' THEN ticket_key END AS ticket_key,
    CASE WHEN outcome IN ('new_ticket', 'low_score') THEN score END AS score FROM x"""

MAIL_TRIAGE_SQL = _TRIAGE_SQL

KEYWORD_SCORE_SQL = """
WITH lex AS (SELECT text, arg_max(score, seq) AS score FROM lexicon GROUP BY text),
t AS (SELECT mail_id, UNNEST(string_split(replace(split_part(lower(body), 'с уважением', 1),
        '_x000d_', ''), ' ')) AS tok FROM mail),
s AS (SELECT mail_id, SUM(COALESCE(lex.score, 0)) AS score
      FROM t LEFT JOIN lex ON translate(t.tok, chr(10) || '.,', '') = lex.text GROUP BY ALL)
SELECT mail_id, CAST(COALESCE(s.score, 0) AS INTEGER) AS score FROM mail LEFT JOIN s USING (mail_id)
"""

EFFECTIVE_LEXICON_SQL = "SELECT text, arg_max(score, seq) AS score FROM lexicon GROUP BY text"

TICKET_REQUESTS_SQL = f"""
WITH x AS ({_TRIAGE_SQL})
SELECT x.mail_id, {_strip_sql('mail.subject', 1)} AS summary, mail.body AS description,
  'BI' AS project, 'Задача' AS issuetype, x.sender AS customer
FROM x JOIN mail USING (mail_id) WHERE x.outcome = 'new_ticket'
"""

THREAD_REPLIES_SQL = f"""
WITH x AS ({_TRIAGE_SQL})
SELECT x.mail_id, x.ticket_key,
  'Пользователь пишет: #S' || COALESCE(split_part(split_part(mail.body, 'с уважением', 1),
    'С уважением', 1), '') AS body
FROM x JOIN mail USING (mail_id) WHERE x.outcome = 'comment'
"""

MAIL_REQUESTS_SQL = f"""
WITH k AS (SELECT *, {_SENDER_SQL} AS customer,
  CASE WHEN contains(lower(subject), 'отчёт') THEN 'отчёт'
       WHEN contains(lower(subject), 'выгрузка') THEN 'выгрузка'
       WHEN contains(lower(subject), 'report') THEN 'report' END AS name
  FROM mail WHERE folder = 'Inbox/Отчёты' AND (contains(sender_address, '@corp.example')
    OR contains(sender_address, '@ops.example.net') OR contains(sender_address, '@cc-partner.example')))
SELECT mail_id, name, CASE name WHEN 'выгрузка' THEN 'run_export' ELSE 'send_report' END AS handler,
  customer, subject, attachments, body, sent_on FROM k WHERE name IS NOT NULL
"""

SENDER_TRIAGE_SUMMARY_SQL = f"""
WITH x AS ({_TRIAGE_SQL})
SELECT sender, COUNT(*) AS mails,
  COUNT(*) FILTER (WHERE outcome = 'untrusted') AS untrusted,
  COUNT(*) FILTER (WHERE outcome = 'not_addressed') AS not_addressed,
  COUNT(*) FILTER (WHERE outcome = 'ignored') AS ignored,
  COUNT(*) FILTER (WHERE outcome = 'comment') AS comment,
  COUNT(*) FILTER (WHERE outcome = 'new_ticket') AS new_ticket,
  COUNT(*) FILTER (WHERE outcome = 'low_score') AS low_score
FROM x GROUP BY ALL
"""

APPROX_DAILY_DISTINCT_SENDERS_SQL = f"""
SELECT CAST(sent_on AS DATE) AS date, COUNT(*) AS mails, COUNT(DISTINCT {_SENDER_SQL}) AS senders
FROM mail GROUP BY ALL
"""

LATEST_MAIL_PER_SENDER_SQL = f"""
SELECT sender, mail_id, sent_on, subject FROM (SELECT *, {_SENDER_SQL} AS sender FROM mail)
WHERE sender IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sender ORDER BY sent_on DESC, mail_id DESC) = 1
"""

TICKET_MAIL_ACTIVITY_SQL = f"""
WITH x AS ({_TRIAGE_SQL})
SELECT ticket_key, COUNT(*) AS replies, COUNT(DISTINCT sender) AS distinct_senders,
  MIN(mail.sent_on) AS first_reply, MAX(mail.sent_on) AS last_reply
FROM x JOIN mail USING (mail_id) WHERE outcome = 'comment' GROUP BY ALL
"""
