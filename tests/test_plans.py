"""Test Spark query plans for pushdown, redundant computation and skew handling."""

import re
from datetime import date
from types import SimpleNamespace

import pytest

from tidevault.cdc.changes import get_table_changes
from tidevault.cdc.lake import append_to_lake
from tidevault.cdc.staging import stage_messages
from tidevault.functions.times import in_date_range
from tidevault.marts.cohorts import cohort_analysis
from tidevault.marts.sales import (
    join_order_month,
    purchase_top_products,
    compute_sales_rollup,
)
from tidevault.model import shop_model
from tidevault.operators.rows import filter_new_rows
from tidevault.operators.salting import HotKeys
from tidevault.operators.timeline import Timeline, position
from tidevault.sources.tables import read_log, read_table


def get_query_plan(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture
def folder(datasets):
    return datasets("sf0.001").folder


def test_cohort_report_scans_three_columns_once(spark, folder, capsys):
    (schema,) = re.findall(
        "ReadSchema: (.*)", get_query_plan(cohort_analysis(spark, folder), capsys)
    )
    assert re.findall(r"(\w+):", schema) == [
        "user_external_id",
        "order_date",
        "total_amount",
    ]


def test_filtered_changes_parse_json_once_and_push_down_topic_filter(
    spark, folder, capsys
):
    changes_df = get_table_changes(
        read_log(spark, folder), shop_model().table("orders")
    )
    plan = get_query_plan(
        changes_df.where("status = 'paid' AND NOT is_deleted"), capsys
    )
    assert plan.count("from_json(") == 1
    assert "EqualTo(topic,order_service.public.orders)" in plan
    assert "Python" not in plan


def test_business_date_filter_is_pushed_down(spark, folder, capsys):
    day = date(2025, 6, 16)
    shipments_df = read_table(spark, folder, "shipments").where(
        in_date_range("dispatched_date", day, day)
    )
    assert "GreaterThanOrEqual(dispatched_date,2025-06-16T00:00)" in get_query_plan(
        shipments_df, capsys
    )


def test_top_n_limit_is_applied_before_shuffle(spark, folder, capsys):
    assert "row_number(), 5, Partial" in get_query_plan(
        purchase_top_products(spark, folder), capsys
    )


def test_filter_new_rows_broadcasts_small_batch(spark, capsys):
    stored_df = spark.range(10**12).toDF("key")
    batch_df = spark.range(100).toDF("key")
    assert re.search(
        "BroadcastHashJoin.*LeftSemi",
        get_query_plan(filter_new_rows(batch_df, stored_df, ["key"]), capsys, "simple"),
    )


def test_lake_append_shuffles_payloads_once(spark, folder, capsys):
    stub_transaction = SimpleNamespace(
        read_if_exists=lambda name: None, append=lambda name, df, partition_by: df
    )
    df = append_to_lake(stub_transaction, read_log(spark, folder), shop_model().topics)
    assert get_query_plan(df, capsys, "simple").count("Exchange") == 1


def test_split_timeline_plan_does_not_grow_with_each_scan(harsh_spark, capsys):
    df = harsh_spark.range(300).selectExpr("least(id, 50) AS key", "id")
    timeline = Timeline.of(df, ["key"], ["id"])
    plan_sizes = set()
    for index in range(3):
        timeline = timeline.scan(**{f"number_{index}": position()})
        plan = get_query_plan(timeline.rows, capsys, "simple")
        plan_sizes.add(
            (plan.count("FileScan"), plan.count("Range ("), plan.count("Exchange"))
        )
    assert timeline.is_cut and len(plan_sizes) == 1


def test_sales_joins_split_skewed_order_and_product_keys(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    ids_df = session.range(60_000)
    items_df = ids_df.selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS order_external_id",
        "string(IF(id % 3 = 1, 0, id)) AS product_sku",
        "1 AS quantity",
        "1.0 AS total_price",
        *(
            f"md5(string(id)) AS product_{name}_snapshot"
            for name in ("name", "category", "brand")
        ),
    )
    orders_df = ids_df.selectExpr(
        "string(id) AS order_external_id", "TIMESTAMP_NTZ '2025-01-01' AS order_date"
    )
    catalog_df = ids_df.selectExpr(
        *(
            f"string(id) AS {name}"
            for name in "product_sku product_name category brand".split()
        )
    )
    total_df = compute_sales_rollup(
        join_order_month(items_df, orders_df),
        catalog_df,
        HotKeys.of(items_df, "product_sku"),
    ).where("level = 0")
    assert [row.purchase_qty for row in total_df.collect()] == [60_000]
    plan = get_query_plan(total_df, capsys, "simple")
    assert re.search(r"Join\(skew=true\) \[order_external_id", plan)
    assert re.search(r"hashpartitioning\(product_sku#\d+, _piece#", plan)
    assert not re.search(r"hashpartitioning\(product_sku#\d+, 64\)", plan)


def test_staging_shuffles_and_sorts_payloads_once(spark, folder, capsys):
    stub_transaction = SimpleNamespace(
        marks={}, read_if_exists=lambda name: None, append=lambda name, df: df
    )
    plan = get_query_plan(
        stage_messages(stub_transaction, read_log(spark, folder), shop_model().topics),
        capsys,
        "simple",
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
