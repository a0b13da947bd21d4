"""Measure the scan and shuffle volume of Spark jobs from an event log in a temporary directory."""

import json
from collections import Counter


def measure_shuffle(spark, log_dir, job):
    """Return the ``rows`` and ``bytes`` shuffled while building and collecting the DataFrame from ``job``."""
    totals = Counter()
    for metrics in _collect_task_metrics(spark, log_dir, job):
        if shuffle_write := metrics.get("Shuffle Write Metrics"):
            totals.update(
                rows=shuffle_write["Shuffle Records Written"],
                bytes=shuffle_write["Shuffle Bytes Written"],
            )
    assert totals["rows"]
    return totals


def scanned(spark, log_dir, job):
    """Return the number of rows read from files while building and collecting the DataFrame from ``job``."""
    n_rows = sum(
        metrics["Input Metrics"]["Records Read"]
        for metrics in _collect_task_metrics(spark, log_dir, job)
        if metrics
    )
    assert n_rows
    return n_rows


def _collect_task_metrics(spark, log_dir, job):
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        job().collect()
        context.listenerBus().waitUntilEmpty(60_000)
    finally:
        context.removeSparkListener(listener)
        listener.stop()

    with (log_dir / "events").open() as event_log:
        task_end_events = (
            json.loads(line)
            for line in event_log
            if line.startswith('{"Event":"SparkListenerTaskEnd"')
        )
        return [event.get("Task Metrics", {}) for event in task_end_events]
