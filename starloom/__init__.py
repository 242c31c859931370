"""Starloom: Spark pipelines that load a document database's change stream into a star-schema warehouse."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
