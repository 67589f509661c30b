"""Spark jobs that build a unified catalogue of scholarly works from overlapping feeds."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle by value so that helpers running in Python workers are serialized with their tasks.
# The package then only needs to be installed where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
