"""Multiclass gradient-boosted trees, trained and scored as Spark jobs.

Implements Friedman (2001), with the second-order gains and missing-value handling of Chen and
Guestrin (2016). MLlib's boosted trees support neither multiclass labels nor missing values, both
of which are required here.
"""

from pyspark import cloudpickle

import tripcast

# This code runs in Python workers. Pickle it by value so that it ships with each task and the
# package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(tripcast)
