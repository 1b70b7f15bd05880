"""Test Parquet compression of stored tables."""

import pyarrow.parquet as pq

from tidevault.storage.store import TableStore


def test_store_compresses_better_than_default_session_codec(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    df = session.range(0, 5000, 1, 1).selectExpr(
        "to_json(named_struct('id', id, 'key', md5(string(id)))) AS text"
    )
    df.write.parquet(f"{tmp_path}/plain")
    TableStore(session, tmp_path / "store").publish("texts", df)
    (baseline_file,), (store_file,) = (
        (tmp_path / folder).rglob("*.parquet") for folder in ("plain", "store")
    )
    assert pq.ParquetFile(store_file).read() == pq.ParquetFile(baseline_file).read()
    assert store_file.stat().st_size < 0.7 * baseline_file.stat().st_size
