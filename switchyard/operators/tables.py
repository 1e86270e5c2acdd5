"""Table writers: append, replace a slice, upsert by key, publish versions.

Parquet tables have no transactional delete, so every replacement is a pure
function (old rows minus the replaced slice, plus the batch) whose result is
written to a new version folder.  Nothing is ever deleted or overwritten:
each write attempt goes to a fresh ``attempt=<id>`` folder, an attempt counts
once Spark's job commit has written its ``_SUCCESS`` marker, and readers take
the first committed attempt.  So readers never see half a table, and a
replayed write of a version (or batch) that already committed is skipped.

A version holds either all rows or a list of parts, which may lie in the files
of earlier versions.  ``replace_parts`` writes only the parts, such as days, that a load
touches.  ``upsert_rows`` adds a part with the changed rows alone; readers take
each key's newest row, and now and then the parts are merged into one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from switchyard.fs import list_children, path_exists
from switchyard.functions.text import content_digest

VERSION_PREFIX = "v="
ATTEMPT_PREFIX = "attempt="


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first committed attempt folder under ``folder``, if any."""
    attempts = sorted(name for name, is_dir in list_children(spark, folder)
                      if is_dir and name.startswith(ATTEMPT_PREFIX))
    for name in attempts:
        path = f"{folder.rstrip('/')}/{name}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def write_once(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` under ``folder`` unless an earlier attempt committed.

    Returns the committed attempt's path.  A new attempt never touches
    another attempt's files.
    """
    done = committed_attempt(df.sparkSession, folder)
    if done is not None:
        return done
    path = f"{folder.rstrip('/')}/{ATTEMPT_PREFIX}{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _version_numbers(spark: SparkSession, table_dir: str) -> list[int]:
    return sorted(int(name[len(VERSION_PREFIX):]) for name, is_dir in list_children(spark, table_dir)
                  if is_dir and name.startswith(VERSION_PREFIX))


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers under ``table_dir`` with a committed attempt."""
    return [v for v in _version_numbers(spark, table_dir)
            if committed_attempt(spark, version_folder(table_dir, v)) is not None]


def version_folder(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{version:010d}"


def version_path(spark: SparkSession, table_dir: str, version: int) -> str | None:
    """Path of the committed data of one version."""
    return committed_attempt(spark, version_folder(table_dir, version))


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """The latest committed version (below ``before`` when given), or None.
    Looks back from the newest, however many there are."""
    for version in reversed(_version_numbers(spark, table_dir)):
        if (before is None or version < before) and version_path(spark, table_dir, version):
            return version
    return None


def read_version(spark: SparkSession, table_dir: str, version: int, schema=None,
                 parts: Callable[[str], bool] | None = None) -> DataFrame:
    """The rows of one committed version; of a version made of parts, only
    those whose label passes ``parts``."""
    path = version_path(spark, table_dir, version)
    found = spark.read.parquet(path)
    if found.columns != PART_LIST:
        return spark.read.schema(schema).parquet(path) if schema is not None else found
    # One row per part, such as a day, however many rows the table has.
    head, *listed = sorted(found.collect(), key=lambda r: (r.path is not None, r.part or ""))
    schema = schema or StructType.fromJson(json.loads(head.schema))
    paths = [f"{table_dir.rstrip('/')}/{r.path}" for r in listed if parts is None or parts(r.part)]
    if not paths:
        return spark.createDataFrame([], schema)
    if head.keys is None or len(paths) == 1:
        return spark.read.schema(schema).parquet(*paths)
    return newest_rows([spark.read.schema(schema).parquet(p) for p in paths], head.keys)


def newest_rows(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Each key's row from the last layer that has one."""
    numbered = [layer.withColumn("_layer", F.lit(i)) for i, layer in enumerate(layers)]
    values = [c for c in layers[0].columns if c not in keys]
    latest = reduce(DataFrame.unionByName, numbered).groupBy(*keys).agg(F.max_by(F.struct(*values), "_layer").alias("_row"))
    return latest.select(*[c if c in keys else F.col(f"_row.{c}") for c in layers[0].columns])


def read_current(spark: SparkSession, table_dir: str, schema=None, before: int | None = None,
                 parts: Callable[[str], bool] | None = None) -> DataFrame | None:
    """The latest committed version of a versioned table (below ``before``
    when given), or None."""
    version = latest_version(spark, table_dir, before)
    return None if version is None else read_version(spark, table_dir, version, schema, parts)


PART, PART_LIST = "_part", ["part", "path", "schema", "keys"]


def _listed(spark: SparkSession, table_dir: str, before: int | None, keyed: bool) -> list[tuple]:
    """The parts of the latest version; one that holds all rows is one part of a ``keyed`` table."""
    latest = latest_version(spark, table_dir, before)
    if latest is None:
        return []
    path = version_path(spark, table_dir, latest)
    found = spark.read.parquet(path)
    if found.columns == PART_LIST:
        rows = found.collect()
        if keyed == any(r.keys for r in rows):
            return sorted((r.part, r.path, None, None) for r in rows if r.path)
    elif keyed:
        return [("000000", path.removeprefix(f"{table_dir}/"), None, None)]
    raise ValueError(f"{table_dir} is stored in another way")


def _publish_list(parts: list[tuple], like: DataFrame, table_dir: str, version: int | None, keys=None) -> str:
    head = (None, None, like.schema.json(), keys)
    schema = "part string, path string, schema string, keys array<string>"
    return publish_version(like.sparkSession.createDataFrame([head, *parts], schema).coalesce(1), table_dir, version)


def replace_parts(rows: DataFrame, table_dir: str, label: Column, touched: Callable[[str], bool],
                  version: int | None = None) -> str:
    """Publish a version in which ``rows`` make up every part whose label is
    ``touched``, and all other parts stay as they are.

    ``label`` gives a row's part; every row must lie in a touched one.  Only
    ``rows`` are written: the version lists the folders of the other parts,
    which earlier versions wrote.  Until that list is committed, readers see
    the version before.
    """
    spark, table_dir = rows.sparkSession, table_dir.rstrip("/")
    if version is not None and (done := version_path(spark, table_dir, version)):
        return done
    kept = [r for r in _listed(spark, table_dir, version, keyed=False) if not touched(r[0])]
    folder = f"parts/{uuid.uuid4().hex}"
    rows.withColumn(PART, label).write.partitionBy(PART).parquet(f"{table_dir}/{folder}")
    new = [(name.removeprefix(f"{PART}="), f"{folder}/{name}", None, None)
           for name, is_dir in list_children(spark, f"{table_dir}/{folder}") if is_dir and name.startswith(f"{PART}=")]
    return _publish_list(kept + new, rows, table_dir, version)


def upsert_rows(changes: DataFrame, table_dir: str, keys: Sequence[str], version: int | None = None,
                merge_every: int = 20) -> str:
    """Publish a version in which ``changes``, one row per key, replace the
    rows of their keys.

    Only the changes are written.  Every ``merge_every`` versions all parts
    are merged into one, so that readers never meet more than that many.  Keys are not null.
    """
    spark, table_dir = changes.sparkSession, table_dir.rstrip("/")
    if version is not None and (done := version_path(spark, table_dir, version)):
        return done
    parts = _listed(spark, table_dir, version, keyed=True)
    if len(parts) + 1 >= merge_every:
        stored = read_current(spark, table_dir, before=version).select(*changes.columns)
        changes, parts = newest_rows([stored, changes], keys), []
    folder = f"parts/{uuid.uuid4().hex}"
    changes.write.parquet(f"{table_dir}/{folder}")
    number = int(parts[-1][0]) + 1 if parts else 0
    return _publish_list(sorted([*parts, (f"{number:06d}", folder, None, None)]), changes, table_dir, version, list(keys))


def publish_version(df: DataFrame, table_dir: str, version: int | None = None,
                    partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a version of ``table_dir`` and return its data path.

    Without ``version`` the next number after every existing version folder
    is used.  Passing a ``version`` (for example a streaming batch id) makes a
    replayed publish find the committed version and leave it as it is.
    """
    spark = df.sparkSession
    if version is None:
        numbers = _version_numbers(spark, table_dir)
        version = (numbers[-1] + 1) if numbers else 0
    return write_once(df, version_folder(table_dir, version), partition_by)


def append_table(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table, creating it when missing."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def not_stored(rows: DataFrame, target: str, key: str, part: str) -> DataFrame:
    """The rows whose ``key`` the table at ``target`` lacks.

    The table is partitioned by ``part``, which a key determines, so only the
    partitions that ``rows`` touch are read.
    """
    spark = rows.sparkSession
    if not path_exists(spark, target):
        return rows
    touched = [row[0] for row in rows.select(part).distinct().collect()]
    schema = StructType([rows.schema[part], rows.schema[key]])
    stored = spark.read.schema(schema).parquet(target).where(F.col(part).isin(touched))
    return rows.join(stored, [part, key], "left_anti")


def replace_window(target: DataFrame, batch: DataFrame, key: str, date_col: str,
                   since) -> DataFrame:
    """Drop target rows whose ``key`` occurs in the batch and whose date is on
    or after ``since`` (no upper bound), then add every batch row."""
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    doomed = target.where(F.col(date_col) >= F.lit(since))
    kept_old = target.where(~F.coalesce(F.col(date_col) >= F.lit(since), F.lit(False)))
    survivors = doomed.join(keys, key, "left_anti")
    return kept_old.unionByName(survivors).unionByName(batch)


def upsert_by_key(target: DataFrame, changes: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Replace every target row of a changed key by the change rows."""
    keys = [key] if isinstance(key, str) else list(key)
    return (target.join(changes.select(*keys).distinct(), keys, "left_anti")
            .unionByName(changes))


def scope_months(scope: DataFrame, min_col: str = "min_date",
                 max_col: str = "max_date") -> DataFrame:
    """One row per calendar month a scope's date range touches (months, not
    days, so one far-off date in a batch adds a handful of rows)."""
    first = F.trunc(F.to_date(F.col(min_col)), "month")
    last = F.trunc(F.to_date(F.col(max_col)), "month")
    return scope.withColumn(
        "scope_month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))


def scope_match(rows: DataFrame, scopes: DataFrame, key_cols: Sequence[str],
                set_cols: Sequence[str], date_col: str, extra: Column | None = None):
    """Join inputs for finding rows inside some scope: date within the scope's
    bounds and each key among the scope's values for it.  Returns the rows
    (with a ``_month`` column), the exploded scopes and the join condition.

    Scopes carry ``min_date``, ``max_date`` and one value array per key
    (``set_cols``).  They are exploded by their first key and by month, so
    the match is an equi-join on (first key, month) followed by exact checks;
    a row only meets the scopes that name its first key in its month.
    """
    k0, s0 = key_cols[0], set_cols[0]
    exploded = (scope_months(scopes)
                .withColumn("_k0", F.explode(F.col(s0)))
                .drop(s0))
    r = rows.withColumn("_month", F.trunc(F.to_date(F.col(date_col)), "month"))
    cond = [(r[k0] == exploded["_k0"]), (r["_month"] == exploded["scope_month"]),
            r[date_col].between(exploded["min_date"], exploded["max_date"])]
    for k, s in zip(key_cols[1:], set_cols[1:]):
        cond.append(F.array_contains(exploded[s], r[k]))
    joined_cond = cond[0]
    for c in cond[1:]:
        joined_cond = joined_cond & c
    if extra is not None:
        joined_cond = joined_cond & extra
    return r, exploded, joined_cond


def replace_scope(target: DataFrame, batch: DataFrame, key_cols: Sequence[str],
                  date_col: str, first_day_only: bool = False) -> DataFrame:
    """Delete target rows dated within the batch's date bounds whose keys each
    occur among the batch's values for that key (a product of value sets, not
    tuples), then append the batch.

    ``first_day_only`` reproduces the legacy delete whose upper bound was the
    batch's first date, so reloading a multi-day batch duplicates later days.
    """
    set_cols = [f"_set_{k}" for k in key_cols]
    upper = F.min(date_col) if first_day_only else F.max(date_col)
    scope = batch.agg(F.min(date_col).alias("min_date"), upper.alias("max_date"),
                      *[F.collect_set(k).alias(s) for k, s in zip(key_cols, set_cols)])
    r, exploded, cond = scope_match(target, scope, key_cols, set_cols, date_col)
    kept = r.join(exploded, cond, "left_anti").drop("_month")
    return kept.unionByName(batch)


def export_report(df: DataFrame, path: str, labels: dict[str, str] | None = None,
                  order_by: Sequence[Column] = ()) -> None:
    """Write an ordered CSV report under display headers to a new ``path``."""
    out = df.orderBy(*order_by) if order_by else df
    if labels:
        out = out.select(*[F.col(c).alias(labels.get(c, c)) for c in df.columns])
    out.write.mode("errorifexists").option("header", True).csv(path)


OUTBOX_CONTENT = ("channel", "recipient", "cc", "subject", "body", "attachments")


def with_message_id(messages: DataFrame, key_col: str | None = None) -> DataFrame:
    """Add ``message_id`` and keep one row per id.

    The id is a digest of the content, or, with ``key_col``, of the channel
    and that source key (for example the mail a request came from), so a
    message derived from the same source keeps its id.
    """
    cols = [F.col(c) for c in OUTBOX_CONTENT]
    if key_col is None:
        mid = content_digest(*cols)
    else:
        mid = content_digest(F.col("channel"), F.col(key_col).cast("string"))
    return messages.select(mid.alias("message_id"), *cols).dropDuplicates(["message_id"])


#: Messages are dealt to so many buckets by a hash of their id, for as long as an outbox lives.
OUTBOX_BUCKETS = 64


def outbox_write(messages: DataFrame, outbox_path: str, key_col: str | None = None) -> None:
    """Append messages whose id the outbox lacks, partitioned by channel and
    bucket of the id.

    Replaying the same messages appends nothing.  Only buckets that hold one
    of the new ids are read, so a small batch stays cheap however much was sent before.
    """
    bucket = F.pmod(F.crc32("message_id"), F.lit(OUTBOX_BUCKETS)).cast("int")
    keyed = with_message_id(messages, key_col).withColumn("bucket", bucket).repartition("bucket").persist()
    append_table(not_stored(keyed, outbox_path, "message_id", "bucket"), outbox_path, ("channel", "bucket"))
    keyed.unpersist()
