"""Corpus table schemas and the row conventions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from tidevault.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# ASCII whitespace, matching the delimiters of `bytes.split`.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

# The columns produced by `build_row_key`.
ROW_KEY_COLUMNS = ["key_id", "key_hash"]


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from `data_dir`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def word_count(text: Column | str) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def build_row_key(id_column: str, *content_columns: str) -> dict[str, Column]:
    """Build a non-null join key that distinguishes rows with null or duplicate ids, unless their content is equal."""
    return {
        "key_id": coalesce(col(id_column).cast("bigint"), lit(-1)),
        "key_hash": xxhash64(
            id_column, *content_columns, *(isnull(name) for name in content_columns)
        ),
    }


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted so that names containing dots resolve."""
    return [col(f"`{name.replace('`', '``')}`") for name in df.columns]


def nest_input_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `given` struct alongside the operator's `columns`, to avoid name collisions."""
    input_struct = struct(*quoted_columns(df)).alias("given")
    return df.select(
        input_struct, *(column.alias(name) for name, column in columns.items())
    )


def unnest_input_columns(df: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Restore the input columns and append the result columns, which replace inputs of the same name."""
    results = {name: col(name) for name in names} | columns
    passthrough = [
        name
        for name in df.schema["given"].dataType.names
        if name.lower() not in results
    ]
    return df.select(*map(col("given").getField, passthrough), *results.values()).toDF(
        *passthrough, *results
    )


def with_text(df: DataFrame, text: Column) -> DataFrame:
    """Replace the text of documents nested by `nest_input_columns`, updating `n_chars` if present."""
    input_struct = col("given").withField("text", col("new_text"))
    if "n_chars" in df.schema["given"].dataType.names:
        input_struct = input_struct.withField(
            "n_chars", length("new_text").cast("bigint")
        )
    return df.withColumn("new_text", text).withColumn("given", input_struct)
