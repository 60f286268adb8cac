"""Default job parameters. Each can be overridden through an argument of the functions that use it."""

from datetime import timedelta

# Batch intervals for the aggregator, the marker monitor and the windowed outlier job.
AGGREGATE_BATCH_INTERVAL = timedelta(seconds=120)
MONITOR_BATCH_INTERVAL = timedelta(seconds=2)
OUTLIER_WINDOW = timedelta(seconds=300)

# Marker that identifies an error in an application's console output.
ERROR_MARKER = "EXP-"

# Minimum occurrences in one batch for a signature to count as frequent rather than rare.
MIN_REPEATS = 3

# Text vectorization and k-means parameters.
NUM_BUCKETS = 10_000
SEED = 10
MAX_ITERATIONS = 20
TOLERANCE = 1e-4

# Decimal places used to compare distances, so that floating-point noise never breaks a tie.
DECIMALS = 6

# Number of centroids the outlier job fits and number of rows it flags, plus ties.
OUTLIER_CLUSTERS = 3
OUTLIER_COUNT = 5

PREVIEW_ROWS = 10_000
