"""Text functions and keyword scores against plain versions."""

import random

from pyspark.sql import functions as F

from switchyard.functions.text import double_text
from switchyard.plans.mail import keyword_score, with_score
from switchyard.sources.tables import read_table


def test_doubles_as_text(spark):
    rng = random.Random(2)
    values = [0.0, 1e7, 12345678.0, 9999999.0, 1e16, 1.5e16, 1e15, 1e-4, 9.9e-5, 5e-05, -2.5e-7, 1e120, 1e-120, 123456789.125]
    values += [rng.choice([1, -1]) * round(rng.random(), rng.randrange(1, 15)) * 10.0 ** rng.randrange(-9, 20) for _ in range(300)]
    got = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double").select("v", double_text(F.col("v")).alias("t")).collect()
    assert got.pop().t is None
    for v, text in got:
        assert text == repr(v)


def test_scores_do_not_depend_on_the_lexicon_size(spark, data_dir):
    root = f"{data_dir}/odd"
    mail, lexicon = read_table(spark, root, "mail"), read_table(spark, root, "lexicon")
    joined = with_score(mail, lexicon, in_row=3).select("mail_id", "score")
    in_row = keyword_score(spark, root)
    assert in_row.exceptAll(joined).isEmpty() and joined.exceptAll(in_row).isEmpty()
    assert with_score(mail, lexicon.limit(0)).where("score <> 0").isEmpty()
