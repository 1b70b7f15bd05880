"""Tests for entity models: both config formats, validation, and vault loads with models other than the shop model."""

import json
from copy import deepcopy
from datetime import datetime
from decimal import Decimal
from itertools import groupby

import pytest

from tests.support.compare import as_tuples, assert_same_rows
from tests.support.dataset import group_by_key
from tests.support.expected_vault import hash_key
from tests.support.log_reading import decode, decode_decimal
from tidevault.model import Satellite, bundled_model, load_model, parse_model
from tidevault.sources.tables import LOG_TABLE, SCHEMAS
from tidevault.storage.store import TableStore
from tidevault.vault.loads import vault_load_any_config
from tidevault.vault.replay import replay_quarantine

BILLING_CONFIG = {
    "system_columns": ["touched_at"],
    "entities": {
        "client": {"key": "client_no", "type": "bigint"},
        "invoice": {"key": "invoice_no", "type": "varchar(4)"},
    },
    "links": {"link_invoice_client": ["invoice", "client"]},
    "sources": {
        "billing": {
            "name": "Billing",
            "tables": {
                "clients": {
                    "keys": ["client"],
                    "satellites": {
                        "sat_client": {
                            "parent": "hub_client",
                            "attributes": {"grade": "text"},
                        }
                    },
                },
                "invoices": {
                    "keys": ["invoice", "client"],
                    "key_names": {"client": ["client_no", "payer_no"]},
                    "links": ["link_invoice_client"],
                    "satellites": {
                        "sat_invoice": {
                            "parent": "hub_invoice",
                            "attributes": {
                                "amount": "decimal(6,1)",
                                "grade": "int",
                                "touched_at": "timestamp",
                            },
                        }
                    },
                },
            },
        }
    },
}
BILLING_TABLE_LIST_YAML = """
system_columns: [touched_at]
reference_names: {client: [payer_no]}
sources:
  - name: billing
    tables:
      - name: clients
        hub: hub_client
        business_key: client_no
        business_key_type: BIGINT
        satellite: sat_client
        attributes: [{name: grade, type: TEXT}]
      - name: invoices
        hub: hub_invoice
        business_key: invoice_no
        business_key_type: VARCHAR(4)
        links: [{name: link_invoice_client, hub_left: hub_invoice, hub_right: hub_client}]
        satellite: sat_invoice
        attributes:
          - {name: amount, type: "DECIMAL(6, 1)"}
          - {name: grade, type: INTEGER}
          - {name: touched_at, type: TIMESTAMP}
"""


def test_both_config_formats_produce_same_model(tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "billing.yaml").write_text(BILLING_TABLE_LIST_YAML)
    (tmp_path / "billing.json").write_text(json.dumps(BILLING_CONFIG))
    assert load_model(tmp_path / "billing.yaml") == load_model(
        tmp_path / "billing.json"
    )


@pytest.mark.parametrize(
    ("setting", "value", "complaint"),
    [
        ("keys", ["invoice", "ghost"], "ghost"),
        ("keys", ["invoice"], "lacks the keys"),
        ("satelites", {}, "unknown settings"),
        ("key_names", {"client": ["x'); --"]}, "plain identifier"),
        (
            "satellites",
            {"sat_client": {"parent": "hub_invoice", "attributes": {"a": "int"}}},
            "different names",
        ),
        (
            "satellites",
            {"sat_x": {"parent": "hub_invoice", "attributes": {"a": "blob"}}},
            "unsupported field type",
        ),
        (
            "satellites",
            {"sat_x": {"parent": "hub_invoice", "attributes": {"touched_at": "int"}}},
            "no attribute",
        ),
        (
            "satellites",
            {
                "sat_x": {
                    "parent": "hub_invoice",
                    "attributes": {"a": "int"},
                    "tracked": ["b"],
                }
            },
            "tracks",
        ),
    ],
)
def test_invalid_model_raises_descriptive_error(setting, value, complaint):
    config = deepcopy(BILLING_CONFIG)
    config["sources"]["billing"]["tables"]["invoices"][setting] = value
    with pytest.raises(ValueError, match=complaint):
        parse_model(config)


def load_billing(spark, data_dir, images, model):
    """Load a vault from after-images, one message per hour, and return a function that reads its tables."""
    messages = [
        (
            f"billing.public.{table}",
            0,
            n,
            datetime(2025, 1, 1, n),
            None,
            json.dumps({"after": image}).encode(),
        )
        for n, (table, image) in enumerate(images)
    ]
    spark.createDataFrame(messages, SCHEMAS[LOG_TABLE]).write.parquet(
        f"{data_dir}/{LOG_TABLE}.parquet"
    )
    vault_load_any_config(spark, data_dir, data_dir / "vault", model)
    return (
        lambda table, *columns: TableStore(spark, data_dir / "vault")
        .read(table)
        .select(*columns)
        .collect()
    )


def model_with_client_attributes(attributes):
    clients = {"satellites": {"sat_client": {"attributes": attributes}}}
    return parse_model(
        BILLING_CONFIG, {"sources": {"billing": {"tables": {"clients": clients}}}}
    ).only("clients")


def test_loads_vault_for_custom_model(spark, tmp_path):
    images = [
        (
            "invoices",
            {
                "invoice_no": "I1",
                "client_no": None,
                "payer_no": 7,
                "amount": 1.25,
                "grade": 1,
            },
        ),
        (
            "invoices",
            {
                "invoice_no": "I1",
                "payer_no": 7,
                "amount": 1.3,
                "grade": 1,
                "touched_at": "ignored",
            },
        ),
        (
            "invoices",
            {
                "invoice_no": "I1",
                "client_no": 8,
                "payer_no": 7,
                "amount": 2,
                "grade": 1,
            },
        ),
        ("invoices", {"invoice_no": "too long", "payer_no": "9", "grade": "gold"}),
        ("clients", {"client_no": 7, "grade": "gold"}),
    ]
    read_rows = load_billing(spark, tmp_path, images, parse_model(BILLING_CONFIG))
    assert_same_rows(
        read_rows("hub_client", "hub_client_id", "client_no"),
        [(hash_key("7"), 7), (hash_key("8"), 8)],
    )
    assert_same_rows(
        read_rows("link_invoice_client", "invoice_no", "client_no"),
        [("I1", 7), ("I1", 8)],
    )
    assert_same_rows(
        read_rows("sat_invoice", "amount", "is_current"),
        [(Decimal("1.3"), False), (2, True)],
    )
    assert read_rows("sat_client", "grade") == [("gold",)]
    assert read_rows("quarantine", "kafka_offset", "bad_fields") == [
        (3, ["grade", "invoice_no", "payer_no"])
    ]


def test_satellite_supports_wide_schema(spark, tmp_path):
    names = [f"answer_{i}" for i in range(120)]
    images = [
        ("clients", {"client_no": 1, name: 5})
        for name in (names[0], names[-1], names[-1])
    ]
    read_rows = load_billing(
        spark,
        tmp_path,
        images,
        model_with_client_attributes(dict.fromkeys(names, "int")),
    )
    assert_same_rows(
        read_rows("sat_client", "version", names[0], names[-1]),
        [(1, 5, None), (2, None, 5)],
    )


def test_field_with_reserved_name_requires_alias(spark, tmp_path):
    with pytest.raises(ValueError, match="reserved"):
        model_with_client_attributes({"version": "int"})
    model = model_with_client_attributes(
        {"row_version": {"type": "int", "sent_as": "version"}}
    )
    read_rows = load_billing(
        spark, tmp_path, [("clients", {"client_no": 1, "version": 7})], model
    )
    assert read_rows("sat_client", "version", "row_version") == [(1, 7)]


def test_quarantine_replay_backfills_history_after_model_is_relaxed(spark, tmp_path):
    images = [
        ("clients", {"client_no": 1, "grade": grade})
        for grade in ("a", "gold", "a", "b", "platinum")
    ]
    read_rows = load_billing(
        spark, tmp_path, images, model_with_client_attributes({"grade": "varchar(1)"})
    )
    assert_same_rows(read_rows("sat_client", "version", "grade"), [(1, "a"), (2, "b")])
    relaxed_model = model_with_client_attributes({"grade": "varchar(4)"})
    replay_df = replay_quarantine(
        spark, None, tmp_path / "vault", relaxed_model
    ).orderBy("version")
    assert [row.origin for row in replay_df.collect()] == [
        "kept",
        "replayed",
        "revealed",
        "kept",
    ]
    for _ in range(2):
        assert read_rows("quarantine", "kafka_offset", "reason") == [
            (4, "invalid_field")
        ]
        assert_same_rows(
            read_rows("sat_client", "version", "grade"),
            enumerate(["a", "gold", "a", "b"], 1),
        )
        replay_quarantine(spark, None, tmp_path / "vault", relaxed_model)


def test_replayed_decimals_preserve_precision_after_type_widening(spark, tmp_path):
    images = [("clients", {"client_no": 1, "debt": debt}) for debt in (5, 10**25, 5)]
    read_rows = load_billing(
        spark, tmp_path, images, model_with_client_attributes({"debt": "decimal(4,1)"})
    )
    replay_quarantine(
        spark,
        None,
        tmp_path / "vault",
        model_with_client_attributes({"debt": "decimal(30,2)"}),
    )
    assert_same_rows(
        read_rows("sat_client", "version", "debt"), [(1, 5), (2, 10**25), (3, 5)]
    )
    assert len(set(read_rows("sat_client", "hash_diff"))) == 2


def test_loads_sql_column_types(spark, tmp_path):
    types = {
        "a": "SMALLINT",
        "b": "DOUBLE PRECISION",
        "c": "TIMESTAMPTZ",
        "d": "JSONB",
        "e": "BYTEA",
    }
    image = {
        "client_no": 1,
        "a": 7,
        "b": 1e-20,
        "c": "2025-01-01T01:00:00+01:00",
        "d": {"k": [1.5]},
        "e": "AAE=",
    }
    read_rows = load_billing(
        spark, tmp_path, [("clients", image)], model_with_client_attributes(types)
    )
    assert read_rows("sat_client", *types) == [
        (7, 1e-20, datetime(2025, 1, 1), '{"k":[1.5]}', b"\x00\x01")
    ]


def model_with_link_table(**settings):
    hubs = [
        {"name": name, "hub": f"hub_{name}", "business_key": f"{name}_no"}
        for name in ("left", "right")
    ]
    link = {
        "name": "pairs",
        "link": "link_pair",
        "attributes": [{"name": "size", "type": "INT"}],
        **settings,
    }
    return parse_model({"sources": [{"name": "shop", "tables": [*hubs, link]}]})


def test_link_table_config_variants_produce_same_model():
    role_config = {
        "hub_refs": {"l": "hub_left", "r": "hub_right"},
        "business_keys": {"l": "one", "r": "other"},
    }
    hub_ref_list = [
        {"hub": "hub_left", "field": "one"},
        {"hub": "hub_right", "bk_field": "other"},
    ]
    model = model_with_link_table(satellite="sat_pair", **role_config)
    assert [key.names for key in model.table("pairs").keys] == [("one",), ("other",)]
    assert (
        model_with_link_table(
            sat="sat_pair", hub_refs={"one": "hub_left", "other": "hub_right"}
        )
        == model
    )
    assert model_with_link_table(sat="sat_pair", hub_refs=hub_ref_list) == model
    with pytest.raises(ValueError, match="unknown settings.*satelite"):
        model_with_link_table(satelite="sat_pair", **role_config)


def expected_changes(data, table):
    """Yield a source table's valid changes, decoding keys and attributes with the reference decoder's type rules."""

    def decode_field(image, field):
        if (raw := image.get(field.member)) is None:
            return None
        if field.type.label == "bigint":
            return raw if type(raw) is int and abs(raw) < 2**63 else ValueError
        if field.type.label.startswith("decimal"):
            amount = decode_decimal(raw, field.type.scale)[1]
            fits_precision = amount is not None and amount.copy_abs() < 10 ** (
                field.type.precision - field.type.scale
            )
            return amount if fits_precision else ValueError
        type_code = {"timestamp": "ts", "boolean": "bool", "inet": "ip"}.get(
            field.type.label, field.type.label
        )
        value = decode(raw, type_code.replace("varchar", "v"))
        return ValueError if value is None else value

    for message in data.all_messages:
        image = message.payload.get("before" if message.is_delete else "after")
        if message.topic == table.topic and isinstance(image, dict) and image:
            key_candidates = {
                key.hub.key.name: [decode_field(image, field) for field in key.fields]
                for key in table.keys
            }
            keys = {
                name: next((value for value in values if value is not None), None)
                for name, values in key_candidates.items()
            }
            values = keys | {
                field.name: decode_field(image, field) for field in table.attributes
            }
            if ValueError not in values.values():
                yield {
                    **values,
                    "at": message.kafka_ts,
                    "is_deleted": message.is_delete,
                    "members": image.keys(),
                }


def expected_satellite_rows(changes, satellite):
    def get_tracked_values(change):
        return change["is_deleted"], *(
            change[name] for name in satellite.compared_names
        )

    changes = [
        c
        for c in changes
        if not satellite.only_when_sent or c["members"] & set(satellite.attribute_names)
    ]
    for parent_key, history in group_by_key(
        changes, lambda c: tuple(c[key] for key in satellite.parent.key_columns)
    ).items():
        if satellite.insert_only:
            versions = [
                group[0]
                for group in group_by_key(
                    (c for c in history if not c["is_deleted"]), get_tracked_values
                ).values()
            ]
        else:
            versions = [next(run) for _, run in groupby(history, get_tracked_values)]
        for version, change in enumerate([] if None in parent_key else versions, 1):
            yield *parent_key, version, change["at"], *(
                change[name] for name in satellite.attribute_names
            )


@pytest.mark.parametrize("names", [["marketing"], ["shop", "lean_history"]])
def test_bundled_model_variants_load_expected_rows(spark, data, tmp_path, names):
    model = bundled_model(*names)
    store = TableStore(spark, tmp_path)
    vault_load_any_config(spark, data.folder, store.root, model)
    changes_by_table = {
        table: list(expected_changes(data, table)) for table in model.tables
    }
    for target in model.targets:
        changes = [
            change
            for table in model.feeds(target)
            for change in changes_by_table[table]
        ]
        if isinstance(target, Satellite):
            columns = [
                *target.parent.key_columns,
                "version",
                "effective_from",
                *target.attribute_names,
            ]
            expected = expected_satellite_rows(changes, target)
        else:
            columns = target.key_columns
            expected = {
                keys
                for change in changes
                if None not in (keys := tuple(change[key] for key in columns))
            }
        assert_same_rows(
            as_tuples(store.read(target.name).select(columns).toArrow()), expected
        )


@pytest.mark.parametrize("job", [vault_load_any_config])
def test_bundled_marketing_model_loads_promo_codes_topic(job, data, result):
    after_images = [
        m.payload.get("after")
        for m in data.all_messages
        if m.topic.endswith(".promo_codes")
    ]
    row_counts = {name: row_count for name, row_count, *_ in as_tuples(result)}
    assert len(row_counts) == 10
    assert row_counts["hub_promotion"] == len(
        {image["promo_code"] for image in after_images if image} - {None}
    )
