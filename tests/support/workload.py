"""Helpers for collecting shuffle and aggregation metrics from Spark's event log."""

import json
from collections.abc import Callable, Iterator
from pathlib import Path
from tempfile import mkdtemp
from typing import NamedTuple

from pyspark.sql import SparkSession


class WorkloadMetrics(NamedTuple):
    """Total shuffle records written and the maximum number of aggregation groups in one task."""

    shuffled_rows: int
    most_groups: int


def workload_of(
    spark: SparkSession, scratch: Path, action: Callable[[], object]
) -> WorkloadMetrics:
    """Run `action` and return its metrics, writing the event log to a new folder in `scratch`."""
    events = _capture_spark_events(spark, Path(mkdtemp(dir=scratch)), action)
    plans = (event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event)
    metric_ids = {
        metric_id for plan in plans for metric_id in _iter_group_metric_ids(plan)
    }
    tasks = [event for event in events if "Task Metrics" in event]
    accumulator_updates = (
        update for task in tasks for update in task["Task Info"]["Accumulables"]
    )
    shuffle_writes = (task["Task Metrics"]["Shuffle Write Metrics"] for task in tasks)
    return WorkloadMetrics(
        sum(write["Shuffle Records Written"] for write in shuffle_writes),
        max(
            int(update["Update"])
            for update in accumulator_updates
            if update["ID"] in metric_ids
        ),
    )


def _capture_spark_events(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    jvm = spark.sparkContext._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    return [
        json.loads(event) for event in (log_dir / "events").read_text().splitlines()
    ]


def _iter_group_metric_ids(plan: dict) -> Iterator[int]:
    if plan["nodeName"] == "HashAggregate":
        output_row_metrics = (
            metric
            for metric in plan["metrics"]
            if metric["name"] == "number of output rows"
        )
        yield from (metric["accumulatorId"] for metric in output_row_metrics)
    for child in plan["children"]:
        yield from _iter_group_metric_ids(child)
