"""Operators that prepare a text corpus for training language models.

They take documents as a DataFrame with an integer `doc_id` and a string `text`. `queries` applies each of them to the
tables of a data folder. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
