"""Spark jobs that derive lake stratification forecasts from ensemble water temperatures."""

import sys

from pyspark import cloudpickle

from limnoflow.settings import Blocks, Physics, Project, Settings

__all__ = ["Blocks", "Physics", "Project", "Settings"]

# Pickle the few functions that run in Python workers by value, so that executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
