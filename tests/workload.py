"""Collect shuffle metrics for a block of code from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from reeltally.session import configured


@dataclass
class ShuffleMetrics:
    """Shuffle write totals, and the maximum shuffle rows read or written by a single task."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_task_rows: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Measure shuffles with automatic broadcast joins disabled. Metrics are populated on exit."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ShuffleMetrics()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            spark_context.hadoopConfiguration(),
        )
        spark_context.listenerBus().waitUntilEmpty()
        listener.start()
        spark_context.addSparkListener(listener)
        try:
            with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
                yield metrics
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "work").read_text().splitlines())
    for task_metrics in (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ):
        n_read = task_metrics["Shuffle Read Metrics"]["Total Records Read"]
        n_written = task_metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        metrics.shuffled_rows += n_written
        metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
        metrics.most_task_rows = max(metrics.most_task_rows, n_read, n_written)


def generate_synthetic_ratings(
    spark: SparkSession, n_users: int, ratings_per_user: int, n_movies: int
) -> DataFrame:
    """Generate ``ratings_per_user`` test ratings for each user, selecting movies by hash."""
    return spark.range(n_users * ratings_per_user, numPartitions=40).selectExpr(
        f"id div {ratings_per_user} AS user_id",
        f"pmod(xxhash64(id), {n_movies}) AS movie_id",
        "double(1 + pmod(xxhash64(id, 1), 5)) AS rating",
        "timestamp_seconds(id) AS rated_at",
    )
