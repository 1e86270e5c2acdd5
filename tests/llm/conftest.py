"""The session of the neighbouring tests, and a short way to build rows."""

import pytest


@pytest.fixture()
def docs(spark):
    def build(*rows):
        return spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return build


@pytest.fixture()
def rng():
    import random
    return random.Random(3)
