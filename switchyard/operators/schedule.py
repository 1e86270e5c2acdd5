"""Recurrence rules of scheduled tasks and the slot arithmetic on them.

A rule fires every day, on listed English weekday names, or on listed days
of the month.  Its slots run from ``start_s`` by ``step_s`` (seconds of day)
up to the first slot reaching or passing ``end_s``, never past 23:59:59.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.functions.timefn import slot_count


@dataclass(frozen=True)
class Rule:
    task: str
    period: str  # 'daily', 'weekly' or 'monthly'
    start_s: int
    end_s: int
    step_s: int = 0
    weekdays: tuple = field(default=())
    days_of_month: tuple = field(default=())

    def __post_init__(self):
        if self.period not in ("daily", "weekly", "monthly"):
            raise ValueError(f"unknown period {self.period!r}")
        if self.step_s < 0 or self.step_s >= 86400:
            raise ValueError("a step must be between 0 and one day")


def hms(h: int, m: int = 0, s: int = 0) -> int:
    return h * 3600 + m * 60 + s


# The task schedule: triage every five minutes, a daily SLA report, an hourly
# load report in office hours, a Monday outage report and a KPI pack twice a month.
DEFAULT_RULES = (
    Rule("mail_triage", "daily", hms(0, 0, 1), hms(23, 55, 15), 300),
    Rule("daily_sla_report", "daily", hms(9), hms(9)),
    Rule("hourly_load_report", "daily", hms(8), hms(20), 3600),
    Rule("weekly_outage_report", "weekly", hms(10), hms(10), weekdays=("Monday",)),
    Rule("monthly_kpi_pack", "monthly", hms(8), hms(8), days_of_month=(1, 15)),
)

RULE_SCHEMA = T.StructType([
    T.StructField("task", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("weekdays", T.ArrayType(T.StringType())),
    T.StructField("days_of_month", T.ArrayType(T.IntegerType())),
    T.StructField("start_s", T.IntegerType()),
    T.StructField("end_s", T.IntegerType()),
    T.StructField("step_s", T.IntegerType()),
])


def _rule_struct(r: Rule) -> Column:
    return F.struct(
        F.lit(r.task).alias("task"), F.lit(r.period).alias("period"),
        F.array(*[F.lit(w) for w in r.weekdays]).cast("array<string>").alias("weekdays"),
        F.array(*[F.lit(d) for d in r.days_of_month]).cast("array<int>").alias("days_of_month"),
        F.lit(r.start_s).cast("int").alias("start_s"), F.lit(r.end_s).cast("int").alias("end_s"),
        F.lit(r.step_s).cast("int").alias("step_s"))


def rules_frame(spark: SparkSession, rules=DEFAULT_RULES) -> DataFrame:
    """The rule parameters as a small table (literals, planned in the JVM),
    with each rule's slot count."""
    rules = list(rules)
    if not rules:
        df = spark.createDataFrame([], RULE_SCHEMA)
    else:
        df = spark.range(1).select(F.inline(F.array(*[_rule_struct(r) for r in rules])))
    return df.withColumn("n_slots", slot_count(F.col("start_s"), F.col("end_s"), F.col("step_s")))


def calendar_gate(day: Column, substring_days: bool = False) -> Column:
    """Whether the rule in scope fires on ``day``.

    ``substring_days`` reproduces the legacy test of a day number as a
    substring of the printed list (so ``[19, 20, 21]`` also fires on 1, 2, 9).
    """
    weekday = F.date_format(day, "EEEE")
    if substring_days:
        monthly = F.array_join(F.col("days_of_month").cast("array<string>"), ", ").contains(
            F.dayofmonth(day).cast("string"))
    else:
        monthly = F.array_contains(F.col("days_of_month"), F.dayofmonth(day))
    return (F.when(F.col("period") == "daily", F.lit(True))
            .when(F.col("period") == "weekly", F.array_contains(F.col("weekdays"), weekday))
            .when(F.col("period") == "monthly", monthly)
            .otherwise(F.lit(False)))
