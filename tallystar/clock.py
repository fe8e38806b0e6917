"""Default business timestamps.

Jobs and queries take their business time as an argument instead of reading the system clock, so
reruns are deterministic. These defaults apply when the caller does not pass one. Like all
timestamps in the warehouse, they are timezone-naive.
"""

from datetime import datetime

# When the source tables were extracted. Used as the load time and the as-of time for age and recency.
EXTRACT_TIME = datetime(2024, 8, 15, 12)

# When the post-extract change logs are merged.
MERGE_TIME = datetime(2024, 10, 1)

# Models train on data before this time and score the data that follows.
TRAINING_CUTOFF = datetime(2024, 1, 1)
