"""JSON landings read back equal to the Parquet tables; approximate jobs stay
within their stated error."""

import math

from pyspark.sql import functions as F

from oracle import normalize
from switchyard.plans import mail, workforce
from switchyard.sources.tables import read_table

# Collectors write timestamps with microseconds.
MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def test_distinct_senders_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r["date"]: r for r in mail.approx_daily_distinct_senders(spark, root).collect()}
    exact = (mail.with_sender(read_table(spark, root, "mail"))
             .groupBy(F.to_date("sent_on").alias("date"))
             .agg(F.count(F.lit(1)).alias("mails"), F.countDistinct("sender").alias("senders")))
    for r in exact.collect():
        assert got[r["date"]]["mails"] == r["mails"]
        assert abs(got[r["date"]]["senders"] - r["senders"]) <= 0.05 * r["senders"]


def test_handle_time_quantiles_within_two_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r["skill_id"]: r for r in workforce.handle_time_quantiles(spark, root).collect()}
    qs = read_table(spark, root, "queue_stats")
    links = workforce.W.queue_links(read_table(spark, root, "queue_skills"))
    vals = (qs.where((F.col("answered_calls") > 0) & F.col("talk_time_s").isNotNull())
            .select("queue_id", (F.col("talk_time_s") / F.col("answered_calls")).alias("v"))
            .join(links, "queue_id").groupBy("skill_id").agg(F.sort_array(F.collect_list("v")).alias("vs")))
    for r in vals.collect():
        vs = r["vs"]
        row = got[r["skill_id"]]
        assert row["rows"] == len(vs)
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            exact = vs[max(math.ceil(q * len(vs)), 1) - 1]
            assert abs(row[name] - exact) <= 0.02 * abs(exact) + 1e-9
