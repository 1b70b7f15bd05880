"""Round-trip tests for sequence packing, and unit tests for the tokenizer and cutting-stock solver."""

import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.corpora import (
    make_document,
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    collect_rows,
    with_conflicting_columns,
)
from tests.support.dataset import group_by_key
from tidevault.llm.cutting_stock import solve_cutting_stock, solve_lp_relaxation
from tidevault.llm.packing import assemble_sequences, pack_documents, packed_pieces
from tidevault.llm.tokenizing import WordwiseTokenizer, read_tokenizer

PLAIN = Tokenizer.from_str(read_tokenizer())
WORDWISE = WordwiseTokenizer(read_tokenizer())
TEXT_FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0\u2003\u3000\u1680<'1.é日😀",
    " ",
    " ",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def token_ids(text):
    return [*PLAIN.encode(text or "", add_special_tokens=False).ids, 1]


def test_packs_each_token_once_into_contiguous_nearly_full_sequences(spark, corpus):
    pieces = collect_rows(packed_pieces(spark, corpus.folder).orderBy("start"))
    pieces_by_doc = group_by_key(pieces, lambda piece: piece["doc_id"])
    assert pieces_by_doc.keys() == {row["doc_id"] for row in corpus.rows}
    for row in corpus.rows:
        ids, doc_pieces = (
            np.array(token_ids(row["text"]), "<u4"),
            pieces_by_doc[row["doc_id"]],
        )
        assert [*(p["start"] for p in doc_pieces), len(ids)] == [
            0,
            *accumulate(p["length"] for p in doc_pieces),
        ]
        for piece in doc_pieces:
            assert piece["doc_tokens"] == len(ids)
            assert piece["ids_crc32"] == zlib.crc32(
                ids[piece["start"] : piece["start"] + piece["length"]]
            )
    sequences = group_by_key(
        sorted(pieces, key=lambda piece: piece["offset"]),
        lambda piece: piece["sequence_id"],
    )
    for sequence_pieces in sequences.values():
        *offsets, end = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert offsets == [piece["offset"] for piece in sequence_pieces] and end <= 2048
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= sum(piece["length"] for piece in pieces) / 2048 / 0.98 + 1


def test_documents_round_trip_through_assembled_sequences(spark):
    pieces = pack_documents(
        with_conflicting_columns(
            create_documents_df(spark, make_edge_case_documents())
        ),
        sequence_length=300,
    )
    unpacked = []
    for sequence in collect_rows(assemble_sequences(pieces, 300, pad_id=7)):
        ids = np.frombuffer(sequence["token_ids"], "<u4").tolist()
        assert ids[sequence["n_tokens"] :] == [7] * (300 - sequence["n_tokens"])
        piece_tokens = (
            ids[start:end]
            for start, end in pairwise(accumulate(sequence["lengths"], initial=0))
        )
        unpacked += zip(
            sequence["doc_ids"], sequence["starts"], piece_tokens, strict=True
        )
    restored = {
        doc_id: sum((p[2] for p in doc_pieces), [])
        for doc_id, doc_pieces in group_by_key(sorted(unpacked), lambda p: p[0]).items()
    }
    assert restored == {
        row["doc_id"]: token_ids(row["text"]) for row in make_edge_case_documents()
    }


@pytest.mark.parametrize(("tokens", "pieces_each"), [(32, 1), (35, 2)])
def test_splits_documents_only_to_reduce_padding(spark, tokens, pieces_each):
    pieces = collect_rows(
        pack_documents(
            create_documents_df(spark, make_documents([" a" * (tokens - 1)] * 200)),
            sequence_length=64,
        )
    )
    assert len(pieces) == 200 * pieces_each
    assert (
        len({piece["sequence_id"] for piece in pieces}) <= 200 * tokens / 64 / 0.98 + 1
    )


def test_packs_all_rows_with_null_or_duplicate_ids(spark):
    rows = [
        make_document(1, "a b"),
        make_document(1, "a b"),
        make_document(None, None),
        make_document(None, "a"),
    ]
    pieces = collect_rows(
        pack_documents(create_documents_df(spark, rows)).orderBy("length")
    )
    assert [(piece["doc_id"], piece["length"]) for piece in pieces] == [
        (None, 1),
        (None, 2),
        (1, 3),
        (1, 3),
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20),
        max_size=6,
    )
)
def test_wordwise_tokenizer_matches_reference(texts):
    ids, offsets = WORDWISE.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        token_ids(text)[:-1] for text in texts
    ]


def test_rejects_non_byte_level_tokenizer(tmp_path):
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(
        path := str(tmp_path / "words.json")
    )
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(path)


def test_lp_relaxation_finds_optimum_of_textbook_instance():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    assert solve_lp_relaxation(sizes, demand, 100)[1].sum() == pytest.approx(
        452.25, abs=0.05
    )
    assert sum(bins for _, bins in solve_cutting_stock(sizes, demand, 100)) in (
        453,
        454,
    )


def test_solver_is_optimal_on_first_fit_decreasing_worst_case():
    """First-fit decreasing needs 11,000 bins for this instance."""
    plan = solve_cutting_stock(
        np.array([23, 26, 27, 51]), np.array([12_000, 6000, 6000, 6000]), 100
    )
    assert sum(bins for _, bins in plan) == 9000


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**11), min_size=1
    )
)
def test_cutting_plan_meets_demand_exactly(histogram):
    sizes, demand = np.array(sorted(histogram.items())).T
    plan = solve_cutting_stock(sizes, demand, 60)
    assert all(pattern @ sizes <= 60 and bins > 0 for pattern, bins in plan)
    assert (sum(pattern * bins for pattern, bins in plan) == demand).all()
