"""Text preprocessing for LLM training: filtering, scanning, near-duplicate removal, mixing, sharding and archiving."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
