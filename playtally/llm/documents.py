"""Column expressions shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def row_key(*content_columns: str) -> Column:
    """Build a document join key that uses a hash of `content_columns` to disambiguate null or duplicate ids.

    Keys sort by doc_id, with nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64(*content_columns).alias("content"),
    )


def nest_rows(docs: DataFrame, **helper_columns: Column) -> DataFrame:
    """Nest each row in a `row` struct so its column names cannot collide with the added `helper_columns`."""
    return docs.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in helper_columns.items()],
    )


def unnest_rows(df: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Restore rows nested by `nest_rows`. A non-null `new_text` replaces `text` and updates `n_chars` if present."""
    if new_text is not None:
        row = F.col("row")
        updated_row = row.withField("text", F.col("text"))
        for field in df.schema["row"].dataType:
            if field.name == "n_chars":
                updated_row = updated_row.withField(
                    field.name, F.length("text").cast(field.dataType)
                )
        df = df.select(row, new_text.alias("text"))
        df = df.select(
            F.when(F.isnull("text"), row).otherwise(updated_row).alias("row")
        )
    return df.select("row.*")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
