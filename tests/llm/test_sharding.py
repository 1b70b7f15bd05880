"""Tests for shard balance, slot assignment and data movement during resharding."""

import zlib
from collections import Counter

import pytest

from tests.llm.corpora import (
    collect_by_id,
    make_document,
    create_documents_df,
    collect_rows,
    with_conflicting_columns,
)
from tests.support.dataset import group_by_key
from tidevault.llm.sharding import (
    assign_shards,
    document_shards,
    find_shard_moves,
    shard_for_key,
    write_shards,
)


def assert_contiguous_slots(rows):
    for shard_rows in group_by_key(rows, lambda row: row["shard"]).values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))


def test_every_document_has_slot_and_only_moves_to_added_shard(spark, corpus):
    sharded = collect_by_id(document_shards(spark, corpus.folder))
    assert len(sharded) == len(corpus.rows)
    assert_contiguous_slots(sharded.values())
    for row in corpus.rows:
        actual = sharded[row["doc_id"]]
        text = (row["text"] or "").encode()
        assert (actual["size"], actual["text_crc32"], actual["law"]) == (
            len(text) + 1,
            zlib.crc32(text),
            "key",
        )
        assert 0 <= actual["shard"] < 16 and actual["grown_shard"] in (
            actual["shard"],
            16,
        )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        spark.range(80_000)
        .groupBy(shard_for_key("id", {3: 1, 5: 2, 9: 5, 11: 0}))
        .count()
        .collect()
    )
    assert counts == pytest.approx({3: 10_000, 5: 20_000, 9: 50_000}, rel=0.03)


@pytest.mark.parametrize(
    ("after", "end", "shard", "share"),
    [
        (5, "to_shard", 4, 1 / 5),
        ({0: 1, 1: 1, 3: 1}, "from_shard", 2, 1 / 4),
        ({0: 3, 1: 1, 2: 1, 3: 1}, "to_shard", 0, 1 / 4),
    ],
)
def test_resharding_minimizes_data_movement(spark, after, end, shard, share):
    move_counts = Counter(
        row[end]
        for row in collect_rows(find_shard_moves(spark.range(40_000), 4, after, "id"))
    )
    assert move_counts == {shard: pytest.approx(40_000 * share, rel=0.04)}


def test_assignment_depends_only_on_key_including_null_and_duplicate_keys(spark):
    rows = [
        make_document(doc_id, text)
        for doc_id in (None, *range(20))
        for text in ("a", "a", None)
    ]
    sharded = collect_rows(
        assign_shards(with_conflicting_columns(create_documents_df(spark, rows)), 3)
    )
    assert_contiguous_slots(sharded)
    assert (
        len(sharded) == len(rows)
        and len({(row["doc_id"], row["shard"], row["order"]) for row in sharded}) == 21
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharded_df = assign_shards(spark.range(500), 4, "id")
    write_shards(sharded_df, output_dir := str(tmp_path / "shards"), rows_per_task=50)
    assert collect_by_id(spark.read.parquet(output_dir), "id") == collect_by_id(
        sharded_df, "id"
    )
