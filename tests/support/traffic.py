"""Measure the shuffle writes of a block of code using a dedicated Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from tastesync.session import overridden


@dataclass
class TrafficStats:
    rows: int = 0
    bytes: int = 0


@contextmanager
def shuffled(spark: SparkSession, folder: Path) -> Iterator[TrafficStats]:
    """Yield shuffle stats, populated on exit. Auto-broadcast is disabled to mimic large tables."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    stats = TrafficStats()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    log_uri = jvm.java.net.URI(folder.as_uri())
    hadoop_conf = sc.hadoopConfiguration()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf, hadoop_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty(120_000)
    sc.addSparkListener(listener)
    try:
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield stats
    finally:
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as events:
        for line in events:
            if line.startswith('{"Event":"SparkListenerTaskEnd"'):
                metrics = (
                    json.loads(line)
                    .get("Task Metrics", {})
                    .get("Shuffle Write Metrics", {})
                )
                stats.rows += metrics.get("Shuffle Records Written", 0)
                stats.bytes += metrics.get("Shuffle Bytes Written", 0)
