"""Filtering, deduplication and mixing of text corpora for language model training."""

from pyspark import cloudpickle

import tallystar

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(tallystar)
