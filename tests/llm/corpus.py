"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  padded \n\n two  ",
    "no\N{NO-BREAK SPACE}break \x1c \x85 stays \N{EM SPACE} whole",
    "Ünï cödé ß İ 漢字 😀 \x00 \N{REPLACEMENT CHARACTER}",
    "\N{ZERO WIDTH NO-BREAK SPACE}<s> a  <|endoftext|> b \N{LOWER ONE EIGHTH BLOCK} it's </s>",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "spans",
    "findings",
    "blob_id",
    "count",
    "block",
    "slot",
    "kept",
    "shard",
    "n_tokens",
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, length: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate a text of `length` random words that are unlikely to repeat."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(length)
    )


def make_near_duplicate(rng: random.Random, text: str, num_edits: int) -> str:
    """Return a near-duplicate of `text` with words randomly replaced, deleted or inserted."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from rows of Python values and a DDL schema."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text, ...)` rows, coalesce to two partitions and add columns with conflicting names."""
    docs = table(
        spark, rows, f"doc_id BIGINT, text STRING{extra_columns_ddl}"
    ).coalesce(2)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) and sort the rows with `sort_rows`."""
    return sort_rows(df.select(*columns or "*").collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted by `repr` for a null-safe ordering."""
    return sorted(map(tuple, rows), key=repr)
