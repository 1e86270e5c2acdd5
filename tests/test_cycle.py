"""The request cycle and outgoing messages checked against plain-Python
recomputation from the jobs they combine."""

import hashlib
import json

from pyspark.sql import functions as F

from switchyard.plans import chat, cycle, mail, runs, tickets
from switchyard.sources.tables import read_table

ROOT = "sf0.001"


def test_task_cycle_logs_one_run_per_request(spark, data_dir):
    root = f"{data_dir}/{ROOT}"
    requests = cycle.cycle_requests(spark, root).collect()
    log = cycle.task_cycle(spark, root).collect()
    assert len(log) == len(requests)
    want = {}
    for r in requests:
        if r["handler"] == "send_report":
            status = "Done" if r["customer"] else "Error"
        elif r["handler"] == "run_export":
            status = "Done" if json.loads(r["params"]).get("subject") else "Error"
        else:
            status = "Done"
        key = (r["name"], r["requested_at"], r["origin"], status)
        want[key] = want.get(key, 0) + 1
    got = {}
    for r in log:
        key = (r["task"], r["ts"], r["system"], r["status"])
        got[key] = got.get(key, 0) + 1
        assert (r["error"] is None) == (r["status"] == "Done")
    assert got == want


def _digest(channel, recipient, cc, subject, body, attachments):
    return (channel, recipient, cc, subject, body, tuple(attachments or ()))


def test_outbox_holds_each_distinct_message_once(spark, data_dir):
    root = f"{data_dir}/{ROOT}"
    landed = read_table(spark, root, "mail")
    outcomes = mail.mail_triage(spark, root)
    want = set()
    for r in mail.requests_from(outcomes, landed).collect():
        want.add(_digest("new_issue", None, None, r["summary"], r["description"], []))
    for r in mail.replies_from(outcomes, landed).collect():
        want.add(_digest("issue_comment", r["ticket_key"], None, None, r["body"], []))
    for r in tickets.ticket_change_mail(spark, root).collect():
        want.add(_digest("mail", r["recipient"], r["cc"], r["subject"], r["body"], r["attachments"]))
    for r in runs.run_alerts(spark, root).collect():
        want.add(_digest("chat", None, None, None, r["message"], []))
    for r in chat.chat_replies(spark, root).collect():
        want.add(_digest("chat_reply", str(r["chat_id"]), None, None, r["reply"], []))
    rows = cycle.outbox_messages(spark, root).collect()
    got = [_digest(r["channel"], r["recipient"], r["cc"], r["subject"], r["body"], r["attachments"])
           for r in rows]
    assert len(got) == len(set(got)) and set(got) == want
    ids = [r["message_id"] for r in rows]
    assert len(set(ids)) == len(ids)
    assert all(len(i) == len(hashlib.sha256(b"").hexdigest()) for i in ids)


def test_notifications_cover_every_event(spark, data_dir):
    root = f"{data_dir}/{ROOT}"
    landed = read_table(spark, root, "mail")
    outcomes = mail.mail_triage(spark, root)
    n_requests = mail.requests_from(outcomes, landed).count()
    n_replies = mail.replies_from(outcomes, landed).count()
    n_changes = tickets.ticket_sync(spark, root).count()
    notes = cycle.ticket_notifications(spark, root)
    counts = {(r["event"], r["channel"]): r["count"]
              for r in notes.groupBy("event", "channel").count().collect()}
    assert counts.get(("new_ticket", "chat_post"), 0) == n_requests
    assert counts.get(("new_ticket", "mail"), 0) == n_requests
    assert counts.get(("comment", "chat_post"), 0) == n_replies
    assert counts.get(("change", "mail"), 0) == n_changes
    posts = notes.where((F.col("event") == "comment")).select("body").collect()
    def spelled(key):
        return "".join(cycle.DIGIT_WORDS[int(c)] + " " if c.isdigit() else c for c in key)

    replies = mail.replies_from(outcomes, landed).collect()
    assert sorted(r["body"] for r in posts) == sorted(f"{r['body']}\nК задаче {spelled(r['ticket_key'])}" for r in replies)
