"""Spark pipelines for monthly commodity prices, from web scraping to star schema analytics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers used in tasks by value, so executors do not need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
