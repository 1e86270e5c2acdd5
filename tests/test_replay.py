"""The windowed ticket-archive replay equals a plain sequential replay."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from switchyard.plans import tickets
from switchyard.plans.tickets import CLOSED, RECORD_COLUMNS, archive_replay_from, snapshot_records
from switchyard.sources.tables import read_table


def sequential_replay(records):
    by_key = {}
    for r in sorted(records, key=lambda r: (r["id"], r["fetched_at"])):
        by_key.setdefault(r["id"], []).append(r)
    out = {}
    for key, snaps in by_key.items():
        archived, changes = dict(snaps[0]), 0
        for s in snaps[1:]:
            status = archived["status"]
            if status is not None and status not in CLOSED and (
                    s["resolutiondate"] != archived["resolutiondate"]
                    or s["comments"] != archived["comments"]):
                customer = archived["customer"]
                archived = dict(s)
                archived["customer"] = customer
                changes += 1
        out[key] = tuple(archived[c] for c in RECORD_COLUMNS) + (changes,)
    return out


def test_replay_matches_sequential(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        recs = [r.asDict() for r in snapshot_records(read_table(spark, root, "issue_snapshots"))
                .collect()]
        want = sequential_replay(recs)
        got = {r["id"]: tuple(r) for r in tickets.ticket_archive_replay(spark, root).collect()}
        assert got == want
        assert any(v[-1] > 0 for v in want.values())


STATUS = st.sampled_from(["Открыт", "В работе", "Done", "Закрыто", None])
RESOLUTION = st.sampled_from([None, dt.date(2026, 1, 2), dt.date(2026, 1, 3)])
DIGEST = st.sampled_from([None, "", "a: #S x\n", "b: #S y\n"])
CUSTOMER = st.sampled_from(["c1@corp.example", "c2@corp.example", None])


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(STATUS, RESOLUTION, DIGEST, CUSTOMER), min_size=1, max_size=6),
                min_size=1, max_size=12))
def test_window_replay_equals_sequential_on_generated_histories(spark, histories):
    # Made-up ticket histories: statuses, dates, digests and reporters drawn from small pools.
    rows = []
    for k, history in enumerate(histories):
        for i, (status, res, digest, customer) in enumerate(history):
            rows.append({"id": f"SD-{k}", "issuetype": "Задача", "status": status, "summary": "s",
                         "description": "d", "created": dt.date(2026, 1, 1), "resolutiondate": res,
                         "assignee": None, "customer": customer, "comments": digest,
                         "fetched_at": dt.datetime(2026, 1, 1) + dt.timedelta(hours=i)})
    schema = ("id string, issuetype string, status string, summary string, description string, "
              "created date, resolutiondate date, assignee string, customer string, "
              "comments string, fetched_at timestamp_ntz")
    recs = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    got = {r["id"]: tuple(r) for r in archive_replay_from(recs).drop("applied_at").collect()}
    assert got == sequential_replay(rows)
