"""Read and summarize a stored vault."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tidevault.cdc.messages import MESSAGE_ID_COLUMNS
from tidevault.model import Model, Satellite, Target
from tidevault.operators.rows import union_all
from tidevault.storage.store import Snapshot, TableStore
from tidevault.vault.merging import read_satellite


@dataclass(frozen=True)
class Vault:
    """A model's tables as of one commit. Satellites include the changes that a running stream hasn't merged yet."""

    tables: Snapshot
    model: Model

    @property
    def store(self) -> TableStore:
        return self.tables.store

    def read(self, name: str) -> DataFrame:
        satellites = {satellite.name: satellite for satellite in self.model.satellites}
        return (
            read_satellite(self.tables, satellites[name])
            if name in satellites
            else self.tables.read(name)
        )

    def current(self, name: str) -> DataFrame:
        """Return the latest version of each history in a satellite, including versions flagged as deleted."""
        return self.read(name).where("is_current")


def get_table_counts(snapshot: Snapshot, model: Model) -> DataFrame:
    """Return each vault table's row count, plus the number of current and delete versions for satellites."""

    def select_count_inputs(target: Target) -> DataFrame:
        flags = ("is_current", "is_deleted") if isinstance(target, Satellite) else ()
        return (
            Vault(snapshot, model)
            .read(target.name)
            .selectExpr(f"'{target.name}' AS table_name", "1 AS one", *flags)
        )

    values_sql = ", ".join(f"('{target.name}')" for target in model.targets)
    is_satellite = col("table_name").isin(
        [satellite.name for satellite in model.satellites]
    )
    placeholder_rows = snapshot.spark.sql(f"""
        SELECT table_name, 0 AS one, false AS is_current, false AS is_deleted
        FROM VALUES {values_sql} AS listed(table_name)""")
    return (
        union_all([placeholder_rows, *map(select_count_inputs, model.targets)])
        .groupBy("table_name")
        .agg(
            F.sum("one").alias("row_count"),
            when(is_satellite, count_if("is_current")).alias("current_count"),
            when(is_satellite, count_if("is_deleted")).alias("delete_count"),
        )
    )


def get_all_versions(snapshot: Snapshot, model: Model) -> DataFrame:
    """Union the versions of all satellites, each with its non-null attribute count and message ID."""

    def select_versions(satellite: Satellite) -> DataFrame:
        first_key, *other_keys = satellite.parent.key_columns
        return read_satellite(snapshot, satellite).selectExpr(
            f"'{satellite.name}' AS satellite",
            f"string(`{first_key}`) AS parent_key",
            f"string({'product_sku' if 'product_sku' in other_keys else 'NULL'}) AS product_sku",
            *("version", "effective_from", "effective_to", "is_deleted"),
            " + ".join(
                f"int(`{name}` IS NOT NULL)" for name in satellite.attribute_names
            )
            + " AS filled_attributes",
            *MESSAGE_ID_COLUMNS,
        )

    return union_all(map(select_versions, model.satellites))
