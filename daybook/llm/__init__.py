"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. Every operator processes texts without
truncation and treats null text as empty. An empty corpus produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies installed but not the library itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
