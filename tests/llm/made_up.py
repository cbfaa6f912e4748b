"""Small tables for the corpus operators. All texts here are made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names of the operators' internal and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id version position line hash shard salt node component leader block vector rank score count label feature"
    " n_words n_lines token_ids lang_pred toxicity kept"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "x",
    "1234 ?!",
    " two  spaces\t\ttabs \n \r\n end ",
    "it's I'LL we've 'quoted'",
    "no\u00a0break \u00a0 \u3000wide \u2003em \u0085next \x1cfile",
    "ÉCOLE İstanbul straße e\u0301 \u0301",
    "日本語のテキスト、句読点。 😀👩\u200d👩\u200d👧",
    "recent letters \u088f's \U000323b0't \U00011de0's",
    "nul\x00byte <|endoftext|> after",
]


def prose(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def table(spark: SparkSession, rows, **column_types: pa.DataType) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).repartition(3)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` pairs."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def collect_sorted_by_id(rows: DataFrame) -> list[dict]:
    return rows.toArrow().sort_by(rows.columns[0]).to_pylist()
