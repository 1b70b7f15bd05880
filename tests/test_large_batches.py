"""Tests for deduplicating batches too large to broadcast against stored message IDs. All messages are synthetic."""

import pytest

from tidevault.cdc import messages as envelopes


@pytest.mark.parametrize(
    ("gaps", "shuffles"), [([], False), ([3, 17], False), (list(range(3, 20)), True)]
)
def test_payloads_are_shuffled_only_if_many_messages_are_late(
    spark, monkeypatch, capsys, gaps, shuffles
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    batch_df = session.range(0, 60, 1, 2).selectExpr(
        "IF(id < 50, 'orders', 'users') AS topic",
        "int(id % 2) AS kafka_partition",
        "id % 50 AS kafka_offset",
        "TIMESTAMP_NTZ '2025-01-01' AS kafka_ts",
        "id AS payload",
    )
    stored_df = batch_df.where((batch_df.payload < 30) & ~batch_df.payload.isin(gaps))
    with monkeypatch.context() as patch:
        patch.setattr(envelopes, "MAX_BROADCAST_IDS", 10)
        new_messages_df = envelopes.exclude_stored_messages(batch_df, stored_df)
    new_messages_df.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == shuffles
    assert new_messages_df.columns == batch_df.columns
    assert sorted(row.payload for row in new_messages_df.collect()) == [
        *gaps,
        *range(30, 60),
    ]
