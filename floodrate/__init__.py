"""Flood-insurance policy analytics on Apache Spark.

Provides column expressions (``functions``), generic skew-tolerant DataFrame operations (``operators``), readers and
writers (``sources``), analyses and batch jobs (``plans``), and their streaming equivalents (``streaming``).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
