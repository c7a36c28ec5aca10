"""Small document tables that the tests of text operators share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first_id=0, schema=SCHEMA):
    rows = [(first_id + i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty and blank texts, repeated rows, a null id and one very long text."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)] + ["naïve", "Straße", "日本", "don't", "x1,y2;", "A-B"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(60)]
    texts += [None, "", "  \n\t ", "one", " ".join(rng.choices(words, k=30_000)), texts[3], texts[3] + " more"]
    docs = documents(spark, texts)
    null_id = spark.createDataFrame([(None, "no id here", None, None, None)], SCHEMA)
    return docs.unionByName(docs.where("doc_id in (3, 60, 61)")).unionByName(null_id)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
