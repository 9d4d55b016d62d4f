"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import functions as F

from tests.helpers import make_df

# Column names that collide with the operators' temporary columns or require quoting.
CLASHING_COLUMN_NAMES = (
    "row key doc number count partition place lot lines words digest node Rank a.b a`b _chunk"
).split()


def make_random_text(seed, num_words):
    """Generate ``num_words`` random words. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(3))
        for _ in range(num_words)
    )


def make_documents_df(spark, data, schema="doc_id long, text string"):
    return make_df(spark, data, schema)


def with_clashing_columns(df):
    extra_columns = [
        F.lit(f"extra {name}").alias(name) for name in CLASHING_COLUMN_NAMES
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("a_map")
    )


def assert_extra_columns_intact(rows):
    assert all(
        row[name] == f"extra {name}" for row in rows for name in CLASHING_COLUMN_NAMES
    )


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
