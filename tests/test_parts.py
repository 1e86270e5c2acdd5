"""Tables whose versions share unchanged parts, and the loads that use them."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from switchyard.operators.tables import (PART, latest_version, publish_version, read_current, read_version, replace_parts,
                                         upsert_by_key, upsert_rows)
from switchyard.plans import sheets, workforce


def days(spark, *rows):
    return spark.createDataFrame(rows, "day string, n int")


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_untouched_parts_are_shared(spark, tmp_root):
    replace_parts(days(spark, ("1", 1), ("2", 2), ("3", 3)), tmp_root, F.col("day"), lambda d: True)
    first = set(glob.glob(f"{tmp_root}/parts/*/*/*.parquet"))
    # Day 3 loses its only row; day 4 is new.
    replace_parts(days(spark, ("2", 20), ("4", 40)), tmp_root, F.col("day"), lambda d: d >= "2")
    written = set(glob.glob(f"{tmp_root}/parts/*/*/*.parquet")) - first
    assert {os.path.basename(os.path.dirname(f)) for f in written} == {f"{PART}=2", f"{PART}=4"}
    assert rows_of(read_version(spark, tmp_root, 0)) == [("1", 1), ("2", 2), ("3", 3)]
    assert rows_of(read_current(spark, tmp_root)) == [("1", 1), ("2", 20), ("4", 40)]
    assert rows_of(read_current(spark, tmp_root, parts=lambda d: d == "4")) == [("4", 40)]


def test_a_table_may_become_empty(spark, tmp_root):
    replace_parts(days(spark, ("1", 1)), tmp_root, F.col("day"), lambda d: True)
    replace_parts(days(spark), tmp_root, F.col("day"), lambda d: True)
    assert rows_of(read_current(spark, tmp_root)) == [] and read_current(spark, tmp_root).columns == ["day", "n"]


def test_a_failed_load_changes_nothing(spark, tmp_root):
    replace_parts(days(spark, ("1", 1), ("2", 2)), tmp_root, F.col("day"), lambda d: True)
    broken = days(spark, ("1", 5), ("2", 0)).withColumn("n", F.when(F.col("n") > 0, F.col("n")).otherwise(F.raise_error(F.lit("lost"))))
    with pytest.raises(Exception, match="lost"):
        replace_parts(broken, tmp_root, F.col("day"), lambda d: True)
    assert latest_version(spark, tmp_root) == 0 and rows_of(read_current(spark, tmp_root)) == [("1", 1), ("2", 2)]


def test_a_replayed_version_stays(spark, tmp_root):
    for n in (1, 2):
        replace_parts(days(spark, ("1", n)), tmp_root, F.col("day"), lambda d: True, version=4)
    assert rows_of(read_current(spark, tmp_root)) == [("1", 1)]


def test_upserts_write_their_rows_only(spark, rng, tmp_root):
    want = days(spark, *[(str(i), i) for i in range(50)])
    publish_version(want, tmp_root)
    for n in range(1, 8):
        changes = days(spark, *[(str(i), 100 * n + i) for i in rng.sample(range(60), 10)])
        upsert_rows(changes, tmp_root, ["day"], merge_every=4)
        want = spark.createDataFrame(upsert_by_key(want, changes, "day").collect(), want.schema)
        assert rows_of(read_current(spark, tmp_root)) == rows_of(want)
        newest = max(glob.glob(f"{tmp_root}/parts/*"), key=os.path.getmtime)
        assert n in (3, 6) or spark.read.parquet(newest).count() == 10
    assert rows_of(read_version(spark, tmp_root, 0)) == sorted((str(i), i) for i in range(50))


def test_a_table_is_stored_in_one_way(spark, tmp_root):
    upsert_rows(days(spark, ("1", 1)), tmp_root, ["day"])
    with pytest.raises(ValueError):
        replace_parts(days(spark, ("1", 1)), tmp_root, F.col("day"), lambda d: True)


def test_mart_refresh_writes_its_own_days_only(spark, data_dir, tmp_root):
    for day in (14, 16):
        workforce.publish_mart(spark, f"{data_dir}/odd", tmp_root, as_of=dt.date(2026, 3, day))
    loads = sorted(glob.glob(f"{tmp_root}/parts/*"), key=os.path.getmtime)
    assert all(os.path.basename(d) >= f"{PART}=2026-03-14" for d in glob.glob(f"{loads[1]}/{PART}=*"))


@pytest.fixture()
def grid(spark, rng):
    """Made-up call statistics: files of one or two sheets with overlapping sites and dates."""
    names = [h for h, _ in sheets.CALL_STATS_LAYOUT]
    cells = []
    for file in "abcde":
        for sheet in rng.choice([["источник"], ["ФВР_new", "источник"]]):
            cells.append((file, sheet, 0, names))
            first = dt.date(2026, rng.randrange(1, 4), rng.randrange(1, 28))
            for row in range(1, rng.randrange(2, 9)):
                day = first + dt.timedelta(days=rng.randrange(6))
                keys = [rng.choice("RS"), rng.choice("xyz"), rng.choice("st"), "g", f"{day} 00:00:00"]
                cells.append((file, sheet, row, keys + [str(row)] * (len(names) - 5)))
    return spark.createDataFrame(cells, "file string, sheet string, row_no int, cells array<string>").cache()


@pytest.fixture(params=range(2))
def rng(request):
    import random
    return random.Random(request.param)


def load_one_by_one(lines, files):
    """Delete each sheet's scope and append its lines, file after file."""
    table = []
    for file in files:
        for sheet in sorted({r.sheet for r in lines if r.file == file}):
            batch = [r for r in lines if (r.file, r.sheet) == (file, sheet)]
            keys = [{getattr(r, k) for r in batch} for k in ("region", "site", "service", "service_group")]
            low, high = min(r.date for r in batch), max(r.date for r in batch)
            table = [r for r in table if not (low <= r.date <= high and all(
                getattr(r, k) in found for k, found in zip(("region", "site", "service", "service_group"), keys)))] + batch
    return sorted((r.file, r.sheet, r.row_no) for r in table)


def test_loads_in_any_order_equal_a_loop(spark, grid, rng, tmp_root):
    lines = sheets.replay_loads(grid, "call_stats")[0].collect()
    batches = [sorted("abcde"), ["d", "c", "b", "a"], rng.choices("abcde", k=4)]
    done = []
    for files in batches:
        done += files
        loads = spark.createDataFrame(list(enumerate(files)), "load int, file string")
        # Repeating the whole batch, and so its last load, changes nothing.
        for _ in range(2):
            sheets.store_loads(grid, tmp_root, "call_stats", loads, origin=True)
            stored = read_current(spark, tmp_root).select(*sheets.ORIGIN)
            assert rows_of(stored) == load_one_by_one(lines, done)
