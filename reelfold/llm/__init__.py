"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. `reelfold.llm.jobs` applies each operator to
a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
