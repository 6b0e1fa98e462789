"""Product defaults and size limits that can be configured per session."""

from pyspark.sql import SparkSession

# User-facing search defaults: prefilled query, minimum score and number of results.
DEFAULT_KEYWORDS = "veal roast, bacon, carrots, parsley, thyme, onion, butter, pepper"
MIN_SCORE = 0.6
RESULT_LIMIT = 5

# Recipes with at least this similarity are treated as near-duplicates.
DUPLICATE_SCORE_THRESHOLD = 0.95
# The minimum possible cosine similarity, for searches without a threshold.
NO_MIN_SCORE = -1.0
# Scores are compared at this precision so that floating-point error never affects ranking.
SCORE_DECIMALS = 9

VECTOR_SIZE = 100
SEED = 123

BROADCAST_BYTES_KEY = "spark.stockpot.broadcastBytes"
BLOCK_ROWS_KEY = "spark.stockpot.blockRows"
WHOLE_FILE_BYTES_KEY = "spark.stockpot.wholeFileBytes"


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size at which a table is broadcast instead of shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def get_block_rows(spark: SparkSession) -> int:
    """Return the number of rows per key, or vectors per block, to process in one batch."""
    return int(spark.conf.get(BLOCK_ROWS_KEY, "16384"))


def get_whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size at which a CSV file is read by a single task instead of split."""
    return int(spark.conf.get(WHOLE_FILE_BYTES_KEY, str(32 << 20)))
