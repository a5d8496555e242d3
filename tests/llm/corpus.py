"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "one",
    "  leading and  double   spaces ",
    "tab\tvertical\x0bfeed\x0creturn\r\nend\n",
    "null\x00byte and no\u00a0break \u00a0 \u2003 space\u3000",
    "ÉCOLE İstanbul Straße \u212a 東京 😀 e\u0301 \u2581mark",
    "it's we'll 12345 ...!? <|endoftext|>  <|endoftext|> <s> </s>",
]
_SYLLABLES = "an bel cor da en fi gol hu in jas ka lo mer no ol pra qui ro sen tu ul va wen yo".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Build a multi-partition DataFrame from ``(id, text)`` pairs or plain texts, which get their index as id."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_dataframe(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add extra columns whose names collide with those an operator uses."""
    return df.withColumns(
        {name: F.lit("clutter") for name in [*column_names.split(), "odd.name"]}
    )


def limit_task_rows(max_rows: int, task: Callable) -> Callable:
    """Wrap a task function so that it fails if its input table has more than ``max_rows`` rows."""

    def wrapper(table, *args):
        assert len(table) <= max_rows
        return task(table, *args)

    return wrapper


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_jvm_only_plan(df: DataFrame) -> None:
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
        if node in get_executed_plan(df)
    ]
