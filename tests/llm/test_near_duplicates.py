"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import pytest

from tests.llm.brute_force import find_connected_components, shingle_set
from tests.llm.corpora import (
    collect_by_id,
    make_document,
    replace_random_words,
    create_documents_df,
    make_documents,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)
from tests.support.work import measured_work
from tidevault.llm.bottom_k import SimilarityConfig
from tidevault.llm.near_duplicates import (
    document_components,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tidevault.operators.parallel import for_each


def expected_groups(rows, threshold_pct=75):
    component_ids = find_connected_components(rows, threshold_pct)
    shingle_counts = {row["doc_id"]: len(shingle_set(row["text"])) for row in rows}
    return {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": shingle_counts[doc_id],
            "component_id": root,
            "kept": doc_id == root,
        }
        for doc_id, root in component_ids.items()
    }


def test_groups_match_brute_force(spark, corpus):
    assert collect_by_id(document_components(spark, corpus.folder)) == expected_groups(
        corpus.rows
    )


@pytest.mark.parametrize(
    ("percent", "tile_shingles"), [(75, 6000), (75, 500_000), (55, 20_000)]
)
def test_large_groups_near_similarity_threshold_match_brute_force(
    spark, percent, tile_shingles
):
    short_text = generate_text("short", 90)
    long_text = generate_text("long", 900)
    passage = generate_text("passage", 80)
    chain_text = generate_text("chain", 900)
    texts = [
        *(replace_random_words(short_text, seed, 1 + seed % 4) for seed in range(150)),
        *(replace_random_words(long_text, seed, 12 + seed % 9) for seed in range(60)),
        *(f"{passage} {generate_text(seed, 5 + seed % 30)}" for seed in range(80)),
        *(
            " ".join(chain_text.split()[start : start + 200])
            for start in range(0, 700, 25)
        ),
    ]
    rows = [make_document(i * 7919 % 1009, text) for i, text in enumerate(texts)]
    groups = near_duplicate_groups(
        create_documents_df(spark, rows),
        SimilarityConfig(percent / 100),
        tile_shingles=tile_shingles,
    )
    assert collect_by_id(groups) == expected_groups(rows, percent)


def test_shuffle_scales_linearly_when_half_of_group_is_just_below_threshold(
    spark, tmp_path
):
    def count_shuffled_rows(group_size):
        text = generate_text("hot", 400)
        rows = make_documents(
            [
                text,
                *(
                    replace_random_words(text, seed, 20 if seed % 2 else 3)
                    for seed in range(group_size)
                ),
            ]
        )
        with measured_work(spark, tmp_path / str(group_size)) as metrics:
            groups = near_duplicate_groups(
                create_documents_df(spark, rows), tile_shingles=10_000
            )
        assert groups.where("kept").count() == group_size // 2 + 1
        return metrics["shuffled_rows"]

    small_shuffle_rows, large_shuffle_rows = for_each(
        spark, [300, 1200], count_shuffled_rows
    )
    assert large_shuffle_rows < 4.5 * small_shuffle_rows


def test_similarity_threshold_is_exact_and_inclusive(spark):
    first_words = generate_text(1, 404).split()
    second_words = generate_text(2, 404).split()
    texts = [
        " ".join(words)
        for words in (first_words, first_words[:304], second_words, second_words[:303])
    ]
    groups = collect_by_id(
        near_duplicate_groups(create_documents_df(spark, make_documents(texts)))
    )
    assert [groups[doc_id]["component_id"] for doc_id in range(4)] == [0, 0, 2, 3]


def test_deduplication_keeps_one_row_per_group_and_all_null_id_rows(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        make_document(None, text),
        make_document(1, text),
        make_document(1, text),
        make_document(2, replace_random_words(text, 0, 1)),
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *rows,
                make_document(2, other_text),
                make_document(3, other_text),
                make_document(4, None),
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [
        row["doc_id"] for row in collect_rows(deduplicated_df.orderBy("doc_id"))
    ] == [None, 1, 4]
