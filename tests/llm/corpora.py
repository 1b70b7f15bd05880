"""Helpers for building small test corpora. All text is synthetic, generated from random letters."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = """given key_id key_hash block part content bucket host path token line size weight start length rank order
    slot shard kept score chances n_words n_bytes spans component_id copy copies epoch fingerprint new_text""".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate seeded random text. Sequences of a few words or more are effectively unique to the seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), n_edits):
        words[index] = generate_text((seed, index), 1) + "x"
    return " ".join(words)


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "web"
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": source and "en",
        "source": source,
        "n_chars": len(text or ""),
    }


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Build rows with unique IDs covering nulls, blanks, special characters, duplicates, shared passages and a very long text."""
    passage = generate_text("passage", 60)
    article = generate_text("article", 200)
    texts = [
        *(
            None,
            None,
            "",
            "",
            " \t\n\x0b\x0c\r ",
            "one",
            "ONE",
            "two words",
            "a b c d e",
            "\x00" * 120,
            "\x00" * 60,
        ),
        *(
            article,
            article,
            article.upper(),
            replace_random_words(article, 1, 2),
            replace_random_words(article, 2, 40),
            f"  {article}\n\n",
        ),
        *(
            f"{generate_text(seed, 70)}\n{passage}\n{generate_text(-seed, 30)}"
            for seed in range(1, 5)
        ),
        *(
            "again " * 300,
            "again " * 200,
            "x" * 5000,
            "line\nline\r\n \nline\n#*$%&|<> \n\n",
        ),
        *(
            "é" * 40 + "è" * 40,
            "ê" + "è" * 40 + "é",
            "日本語の文章です。" * 20,
            "😀 a\u00a0b \u2003c\x1cd \x85 " * 20,
        ),
        *(
            "it's  <|endoftext|> we'll <b> \n x ",
            generate_text("long", 40_000) + " " + passage,
        ),
    ]
    ids = [-(2**63), -5, *range(10, 7 * len(texts) - 11, 7), 2**63 - 2]
    sources = ["web", "web", "books", None, "", "Ärger"]
    return [
        make_document(doc_id, text, sources[n % 6])
        for n, (doc_id, text) in enumerate(zip(ids, texts, strict=True))
    ]


def create_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def collect_rows(df: DataFrame) -> list[dict]:
    assert len(set(df.columns)) == len(df.columns)
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
