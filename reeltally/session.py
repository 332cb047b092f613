"""Create and configure Spark sessions."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Settings required for AQE skew join handling. Above 2,000 shuffle partitions, Spark averages
# shuffle block sizes and would miss a hot key unless configured to record skewed blocks accurately.
_MAX_ACCURATE_SIZE_PARTITIONS = 2_000
_LARGE_BLOCK_FACTOR = "spark.shuffle.accurateBlockSkewedFactor"
_SKEW_JOIN_CONF_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)
SKEW_SETTINGS = dict.fromkeys(_SKEW_JOIN_CONF_KEYS, "true") | {_LARGE_BLOCK_FACTOR: "5"}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session that overrides cluster defaults with ``SKEW_SETTINGS``, then ``conf``."""
    builder = SparkSession.builder.appName("reeltally").config(
        map=SKEW_SETTINGS | dict(conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether the session is configured to detect and split skewed join partitions."""
    if any(spark.conf.get(key).lower() != "true" for key in _SKEW_JOIN_CONF_KEYS):
        return False
    has_accurate_sizes = (
        int(spark.conf.get(SHUFFLE_PARTITIONS)) <= _MAX_ACCURATE_SIZE_PARTITIONS
    )
    return has_accurate_sizes or float(spark.conf.get(_LARGE_BLOCK_FACTOR, "0")) > 0


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single process) rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
