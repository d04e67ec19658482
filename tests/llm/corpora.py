"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with intermediate columns, plus one that needs quoting. Operators must preserve all of them.
PASSTHROUGH_COLUMNS = (
    "key",
    "node",
    "count",
    "text_hash",
    "document",
    "word",
    "fold",
    "with.dot",
)


def prose(
    seed: object,
    num_words: int,
    syllables: str = "ka lo mi tu ser né ga ri bo fun dal es",
) -> str:
    """Generate text from words of one to four syllables, deterministically for a given seed."""
    rng, choices = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with filler words."""
    rng, words = Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(("the", "and", f"new{rng.randrange(1_000)}"))
    return " ".join(words)


def make_edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty, blank, very long and non-ASCII texts, a duplicate row, and duplicate and null IDs."""
    texts = [
        None,
        "",
        " \n\t",
        "x",
        "😀 漢字 \x00 é" * 9,
        "ab" * 40_000,
        prose("long", 30_000),
        prose("twice", 40),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], prose("same id", 40)),
        (None, prose("twice", 40)),
        (None, None),
    ]


def table(
    spark: SparkSession, schema: str, rows: Sequence[tuple], partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from ``rows`` and ``schema``, and add :data:`PASSTHROUGH_COLUMNS`."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    arrow_table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    )
    df = spark.createDataFrame(arrow_table, schema).coalesce(partitions)
    return df.withColumns({name: lit(name) for name in PASSTHROUGH_COLUMNS})


def documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 2
) -> DataFrame:
    """Create a DataFrame from ``doc_id, text`` rows using :func:`table`."""
    return table(spark, "doc_id long, text string", rows, partitions)


def collect_checked_rows(df: DataFrame) -> list[dict]:
    """Collect an operator's output, asserting that column names are unique and passthrough columns are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS)
    return rows
