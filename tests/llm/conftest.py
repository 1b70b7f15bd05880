"""Parametrized corpus fixture shared by all operator tests."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, make_edge_case_documents


@dataclass(frozen=True)
class Corpus:
    """A test corpus's data directory and document rows."""

    folder: str
    rows: list[dict]


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus(
    request: pytest.FixtureRequest, datasets, tmp_path_factory: pytest.TempPathFactory
) -> Corpus:
    if request.param == "sample":
        return Corpus(datasets("sf0.01").folder, datasets("sf0.01").rows("documents"))
    data_dir = tmp_path_factory.mktemp(request.param)
    rows = make_edge_case_documents() if request.param == "odd" else []
    labels = [
        {
            "doc_id": row["doc_id"],
            "quality": [1, 1, 1, 1, 0, None][i % 6],
            "toxic": [0, None][i % 2],
        }
        for i, row in enumerate(rows)
    ]
    label_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(labels, label_schema), data_dir / "labels.parquet"
    )
    return Corpus(str(data_dir), rows)
