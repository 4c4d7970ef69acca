"""Prepare text corpora for language-model training: filter, deduplicate, sanitise, mix and tokenize.

Text operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and return its rows with
additional columns. Input columns with the same name as an output column are overwritten; all others are unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
