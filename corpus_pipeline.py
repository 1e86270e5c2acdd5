"""Corpus preparation in five stages, each on what the one before kept.

Low-quality documents go first, then repeated lines, near-duplicate documents
and repeated passages; what is left is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.llm import lines, ngram_join, packing, quality, substrings
from switchyard.llm.corpus import read
from switchyard.session import run_folder

STAGES = [
    ("quality", quality.keep_good),
    ("lines", lines.drop_repeated_lines),
    ("near_duplicates", ngram_join.keep_one_per_class),
    ("substrings", substrings.drop_repeats),
    ("packing", packing.pack_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``.  Each stage's result is
    stored in the shared checkpoint folder and read by the next."""
    folder = run_folder(spark, "corpus")
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        # Stages take (spark, documents, folder of the tables).
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
