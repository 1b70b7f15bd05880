"""Test that a replay does not rewrite or shuffle unaffected data. All rows are synthetic."""

from decimal import Decimal

from tests.support.work import measured_work
from tidevault.functions.field_types import parse_type
from tidevault.model import Field, Satellite, shop_model
from tidevault.storage.store import TableStore
from tidevault.vault.merging import adopt_types
from tidevault.vault.replay import with_origins
from tidevault.vault.satellites import typed_hash_diff


def test_decimal_widening_preserves_files_and_hashes_unless_scale_changes(
    spark, tmp_path
):
    def make_satellite(type_name):
        return Satellite(
            "prices",
            shop_model().target("hub_product"),
            (Field("price", parse_type(type_name)),),
        )

    df = spark.sql("SELECT CAST(-12.34 AS DECIMAL(9, 2)) AS price, false AS is_deleted")
    with TableStore(spark, tmp_path).transaction() as transaction:
        transaction.append(
            "prices",
            df.withColumn("hash_diff", typed_hash_diff(make_satellite("decimal(9,2)"))),
        )
        folders = transaction.folders("prices")
        for type_name, keeps_files in (
            ("decimal(12,2)", True),
            ("decimal(14,3)", False),
        ):
            adopt_types(transaction, make_satellite(type_name))
            stored_df = transaction.read("prices")
            assert (
                transaction.folders("prices") == folders,
                dict(stored_df.dtypes)["price"],
            ) == (keeps_files, type_name)
            hash_matches = stored_df.hash_diff == typed_hash_diff(
                make_satellite(type_name)
            )
            assert stored_df.where("price < 0").select(
                "price", hash_matches
            ).collect() == [(Decimal("-12.34"), True)]


def test_with_origins_does_not_shuffle_unaffected_histories(spark, tmp_path):
    after_df = spark.range(5000).selectExpr(
        "'prices' AS satellite",
        "string(id DIV 5) AS parent_key",
        "string(NULL) AS product_sku",
        "'products' AS topic",
        "0 AS kafka_partition",
        "id AS kafka_offset",
    )
    before_df = after_df.where("kafka_offset NOT IN (2, 3)")
    released_df = after_df.where("kafka_offset = 2")
    with measured_work(spark, tmp_path / "work") as metrics:
        origins = dict(
            with_origins(after_df, before_df, released_df)
            .select("kafka_offset", "origin")
            .collect()
        )
    assert origins == dict.fromkeys(range(5000), "kept") | {
        2: "replayed",
        3: "revealed",
    }
    assert metrics["shuffled_rows"] < 100
