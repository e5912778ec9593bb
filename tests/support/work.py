"""Collect a job's task metrics from the Spark event log."""

import json
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class JobMetrics:
    shuffled_rows: int
    most_rows_received: int
    shuffled_bytes: int
    rows_read: int


def run_with_metrics(spark, log_dir, job):
    """Run ``job``, logging events to ``log_dir``, and return its result and :class:`JobMetrics`."""
    Path(log_dir).mkdir()
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
    attempt_id = jvm.scala.Option.empty()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", attempt_id, log_uri, conf, sc.hadoopConfiguration()
    )
    sc.listenerBus().waitUntilEmpty(120_000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        result = job()
        sc.listenerBus().waitUntilEmpty(120_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with open(Path(log_dir) / "events") as log_file:
        task_end_events = (
            json.loads(line) for line in log_file if "SparkListenerTaskEnd" in line[:40]
        )
        task_metrics = [
            event["Task Metrics"]
            for event in task_end_events
            if "Task Metrics" in event
        ]
    return result, JobMetrics(
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
        max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
        ),
        sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics
        ),
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
    )
