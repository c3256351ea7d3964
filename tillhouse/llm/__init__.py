"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, each operator reads documents from the columns ``doc_id`` (an integer)
and ``text``, ignores all other columns regardless of name, and treats null text as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with each task, so executors do not need it installed. This does
# not apply to broadcast variables, which must therefore hold only plain arrays and containers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
