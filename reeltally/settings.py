"""Tuning parameters read from the Spark configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting that can be overridden with ``--conf key=value``."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Maximum rows of one group that a task processes before the group is split across tasks.
SLICE_ROWS = Setting("spark.reeltally.sliceRows", 50_000)

# Number of group members paired at a time. Larger groups are split into tiles of this size.
TILE_SIZE = Setting("spark.reeltally.tileSize", 512)

# Maximum movie pairs one account may generate per vote in the input before it is deferred.
PAIRS_PER_VOTE = Setting("spark.reeltally.pairsPerVote", 50)

# Number of edges one task holds in memory while computing connected components.
LINKS_PER_TASK = Setting("spark.reeltally.linksPerTask", 1_000_000)

# Number of ratings per user block. One task holds a block in memory with its per-movie statistics.
BLOCK_RATINGS = Setting("spark.reeltally.blockRatings", 24_000_000)

# Number of rows one task aggregates in memory when most grouping keys are unique.
TASK_ROWS = Setting("spark.reeltally.taskRows", 1_000_000)

# Number of votes one task holds in memory while counting the users shared by each movie pair.
CELL_VOTES = Setting("spark.reeltally.cellVotes", 8_000_000)

# Number of change sets a versioned table accumulates before it is compacted by a full rewrite.
MAX_CHANGE_SETS = Setting("spark.reeltally.maxChangeSets", 10)

# Bucket count for a stream's state tables, fixed on first start. Allow about 1 GB per bucket.
STATE_BUCKETS = Setting("spark.reeltally.stateBuckets", 16)

# Number of input bytes a stream reads per micro-batch.
BATCH_BYTES = Setting("spark.reeltally.batchBytes", 64 * 2**30)
