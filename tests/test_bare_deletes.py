"""Test that deletes containing only a serial ID are resolved from that key's change history. All data is synthetic."""

from tests.support.work import measured_work
from tidevault.vault.bare_deletes import classify_deletes


def test_unrelated_changes_are_not_shuffled_and_redeliveries_are_deduplicated(
    spark, tmp_path
):
    changes_df = spark.range(0, 5004, 1, 2).selectExpr(
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-01-01') AS kafka_ts",
        "'orders' AS topic",
        "0 AS kafka_partition",
        "id AS kafka_offset",
        "binary(string(IF(id < 5000, id, array(1, 1, 2, -1)[int(id) - 5000]))) AS key_bytes",
        "IF(id < 5000, array(string(id DIV 2)), NULL) AS parent",
        "id >= 5000 AS is_deleted",
    )
    with measured_work(spark, tmp_path / "work") as metrics:
        outcomes = (
            classify_deletes(changes_df.union(changes_df))
            .select("kafka_offset", "parent", "outcome")
            .collect()
        )
    assert sorted(outcomes) == [
        (5000, ["0"], "applied"),
        (5001, ["0"], "already_deleted"),
        (5002, ["1"], "superseded"),
        (5003, None, "unresolved"),
    ]
    assert metrics["shuffled_rows"] < 200
