"""Declared schemas of the landed tables and their readers.

Every table is read with its declared ``StructType``: no inference, stable
types across files, and the scan only decodes the columns a plan selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from switchyard.fs import is_directory

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


QUEUE_STATS = _struct(
    ("date_id", _I), ("interval_id", _I), ("queue_id", _I),
    ("offered_calls", _L), ("overflow_in_calls", _L), ("abandoned_calls", _L),
    ("answered_calls", _L), ("answered_calls_within_sl", _L),
    ("talk_time_s", _L), ("after_call_work_s", _L))

WORKLOAD_FORECAST = _struct(
    ("date_id", _I), ("interval_id", _I), ("skill_id", _I), ("scenario_id", _I),
    ("forecasted_calls", _D), ("forecasted_talk_time_s", _D),
    ("forecasted_after_call_work_s", _D))

STAFF_SCHEDULE = _struct(
    ("date_id", _I), ("interval_id", _I), ("skill_id", _I), ("scenario_id", _I),
    ("scheduled_resources_m", _D), ("forecasted_resources_m", _D),
    ("forecasted_resources_incl_shrinkage_m", _D))

INTERVAL_BRIDGE = _struct(
    ("date_id", _I), ("interval_id", _I), ("time_zone_id", _I),
    ("time_zone_code", _S), ("date_date", T.DateType()), ("interval_name", _S),
    ("local_date_id", _I), ("local_date", T.DateType()),
    ("local_interval_id", _I), ("local_interval_name", _S))

QUEUE_SKILLS = _struct(
    ("skill_id", _I), ("skill_name", _S), ("queue_id", _I),
    ("mrf_target_id", _I), ("skill_target_id", _I), ("sip_group_id", _I))

SHEET_CELLS = _struct(
    ("file", _S), ("sheet", _S), ("row_no", _I), ("cells", T.ArrayType(_S)))

INCIDENTS = _struct(
    ("id", _L), ("region", _S), ("service", _S), ("comment", _S), ("notes", _S),
    ("actions", _S), ("severity", _S), ("event_start", _TS), ("event_end", _TS),
    ("staff", _I), ("appeals", _I), ("worst_sl", _D), ("worst_lcr", _D))

MAIL = _struct(
    ("mail_id", _L), ("folder", _S), ("sender_type", _S), ("sender_address", _S),
    ("sender_smtp", _S), ("to", _S), ("subject", _S), ("body", _S),
    ("sent_on", _TS), ("attachments", T.ArrayType(_S)))

MAIL_LINES = _struct(("line_id", _L), ("folder", _S), ("file", _S), ("line", _S))

LEXICON = _struct(("seq", _I), ("text", _S), ("score", _I))

ISSUE_FIELDS = _struct(
    ("issuetype", _struct(("name", _S))),
    ("status", _struct(("name", _S), ("description", _S))),
    ("summary", _S), ("description", _S), ("created", _S),
    ("resolutiondate", _S), ("assignee", _S), ("reporter", _S))

ISSUE_SNAPSHOTS = _struct(
    ("key", _S), ("fetched_at", _TS), ("fields", ISSUE_FIELDS),
    ("comments", T.ArrayType(_struct(("id", _L), ("author", _S), ("body", _S)))),
    ("attachments", T.ArrayType(
        _struct(("filename", _S), ("size", _L), ("mime_type", _S)))))

RUN_LOG = _struct(
    ("ts", _TS), ("task", _S), ("worker", _S), ("status", _S), ("customer", _S),
    ("system", _S), ("error", _S), ("push_it", T.BooleanType()))

CHAT_POLLS = _struct(("poll_id", _L), ("fetched_at", _TS), ("response", _S))

SCHEMAS: dict[str, T.StructType] = {
    "queue_stats": QUEUE_STATS,
    "workload_forecast": WORKLOAD_FORECAST,
    "staff_schedule": STAFF_SCHEDULE,
    "interval_bridge": INTERVAL_BRIDGE,
    "queue_skills": QUEUE_SKILLS,
    "sheet_cells": SHEET_CELLS,
    "incidents": INCIDENTS,
    "mail": MAIL,
    "mail_lines": MAIL_LINES,
    "lexicon": LEXICON,
    "issue_snapshots": ISSUE_SNAPSHOTS,
    "run_log": RUN_LOG,
    "chat_polls": CHAT_POLLS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema.

    When ``root/name.parquet`` is a folder, every file landing in it is read
    once.  Otherwise the stream watches ``root`` for files named
    ``name.parquet`` or ``name-<anything>.parquet``.  The query's checkpoint
    records which files were read.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder = table_path(root, name)
    if is_directory(spark, folder):
        return reader.parquet(folder)
    return (reader.option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}")
            .parquet(root))


def jdbc_table_scan(spark: SparkSession, url: str, table: str,
                    properties: dict | None = None) -> DataFrame:
    """Read a whole table over JDBC."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def jdbc_query_scan(spark: SparkSession, url: str, sql: str,
                    partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None,
                    properties: dict | None = None) -> DataFrame:
    """Run a filtered query at the source and read its result over JDBC.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that run in parallel on executors.
    """
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({sql}) q"))
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
