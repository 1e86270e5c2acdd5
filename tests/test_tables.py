"""Versioned publishing, the outbox and report export."""

import os
import re

from pyspark.sql import functions as F

from switchyard.operators.tables import (committed_versions, not_stored, outbox_write, publish_version,
                                         read_current)
from switchyard.plans import incidents


def test_versions_publish_whole_tables(spark, tmp_root):
    table = f"{tmp_root}/t"
    assert read_current(spark, table) is None
    publish_version(spark.range(3), table)
    publish_version(spark.range(5), table)
    os.makedirs(f"{table}/v=0000000009/attempt=x")  # an uncommitted write: no _SUCCESS marker
    assert committed_versions(spark, table) == [0, 1]
    assert read_current(spark, table).count() == 5
    assert read_current(spark, table, before=1).count() == 3
    publish_version(spark.range(7), table, version=1)  # a replay of version 1 keeps it
    assert read_current(spark, table).count() == 5
    publish_version(spark.range(2), table)
    assert committed_versions(spark, table) == [0, 1, 10]


def _messages(spark, bodies):
    return spark.createDataFrame(
        [("chat", None, None, None, b, []) for b in bodies],
        "channel string, recipient string, cc string, subject string, body string, "
        "attachments array<string>")


def test_outbox_appends_each_content_once(spark, tmp_root):
    box = f"{tmp_root}/outbox"
    outbox_write(_messages(spark, ["a", "b", "a"]), box)
    outbox_write(_messages(spark, ["a", "b", "c"]), box)
    got = spark.read.parquet(box)
    assert sorted(r["body"] for r in got.collect()) == ["a", "b", "c"]
    assert [r["channel"] for r in got.select("channel").distinct().collect()] == ["chat"]


def test_outbox_reads_the_buckets_of_new_ids_only(spark, tmp_root):
    box = f"{tmp_root}/outbox"
    outbox_write(_messages(spark, []), box)
    outbox_write(_messages(spark, [str(i) for i in range(300)]), box)
    stored = spark.read.parquet(box)
    assert stored.count() == 300 and stored.select("bucket").distinct().count() > 30
    known = stored.where("body in ('7', '8')").select("message_id", "bucket")
    new = not_stored(known, box, "message_id", "bucket")
    assert new.isEmpty()
    text = new._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ IN|PartitionFilters: \[[^\]]*bucket#\d+ = ", text)


def test_report_export_uses_display_headers(spark, data_dir, tmp_root):
    out = f"{tmp_root}/report"
    incidents.export_incident_report(spark, f"{data_dir}/sf0.01", out)
    df = spark.read.option("header", True).option("multiLine", True).csv(out)
    assert df.columns[:3] == ["День", "Неделя", "Регион"]
    assert df.count() == incidents.incident_report(spark, f"{data_dir}/sf0.01").count()
    starts = [r[0] for r in df.select(F.col("`Начало сбоя`")).collect()]
    assert starts == sorted(starts, reverse=True)
