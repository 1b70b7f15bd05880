"""Collect job and shuffle metrics for a block of code from a Spark event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def measured_work(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of `jobs` and `shuffled_rows` for the calling thread and its child threads, populated on exit."""
    sc, metrics = spark.sparkContext, Counter()
    jvm, scala_sc = sc._jvm, sc._jsc.sc()
    folder.mkdir(parents=True)
    conf = (
        scala_sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    scala_sc.addSparkListener(listener)
    sc.setLocalProperty("measured", str(folder))
    try:
        yield metrics
    finally:
        sc.setLocalProperty("measured", None)
        scala_sc.listenerBus().waitUntilEmpty(120_000)
        scala_sc.removeSparkListener(listener)
        listener.stop()
    stage_ids = set()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if event["Event"] == "SparkListenerJobStart" and event["Properties"].get(
            "measured"
        ) == str(folder):
            metrics["jobs"] += 1
            stage_ids.update(event["Stage IDs"])
        elif (
            event["Event"] == "SparkListenerTaskEnd"
            and event["Stage ID"] in stage_ids
            and "Task Metrics" in event
        ):
            metrics["shuffled_rows"] += event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
