"""Test warehouse operations: the nightly run, mart reloads, the lake, the cohort view and the CLI."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from tidevault.cdc.lake import lake_daily_activity
from tidevault.cli import build_parser
from tidevault.jobs import JOBS
from tidevault.marts.cohorts import cohort_analysis, publish_cohort_view
from tidevault.marts.deliveries import (
    delivery_mart_backfill,
    delivery_mart_daily,
    load_business_date,
)
from tidevault.marts.purchases import dq_purchase_mart_rules, purchase_mart_refresh
from tidevault.plans.maintenance import compact_lake_days, publish_tables, query_store
from tidevault.plans.warehouse import run_stages, warehouse_end_to_end
from tidevault.quality.reconciliation import reconcile_store
from tidevault.quality.vault_checks import check_vault
from tidevault.sources.tables import read_table
from tidevault.storage.store import TableStore


@pytest.mark.parametrize(
    ("failures", "marks"), [(2, {"first": 1, "flaky": 3}), (3, {"first": 1})]
)
def test_failed_stage_is_retried_twice(spark, tmp_path, failures, marks):
    store, attempts = TableStore(spark, tmp_path), []

    def run_flaky_stage(transaction):
        attempts.append(transaction)
        transaction.marks["flaky"] = len(attempts)
        if len(attempts) <= failures:
            raise OSError

    stages = {
        "first": lambda transaction: transaction.marks.update(first=1),
        "flaky": run_flaky_stage,
    }
    if "flaky" in marks:
        run_stages(store, stages, retry_delay_seconds=0)
    else:
        with pytest.raises(OSError):
            run_stages(store, stages, retry_delay_seconds=0)
    assert (len(attempts), store.snapshot().marks) == (3, marks)


def test_cli_help_and_docs_list_every_job(pytestconfig):
    usage = build_parser().format_help()
    job_docs = (pytestconfig.rootpath / "docs" / "jobs.md").read_text()
    assert [
        name for name in JOBS if name not in usage or f"`{name}`" not in job_docs
    ] == []
