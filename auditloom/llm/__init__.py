"""Operators that turn documents, web pages and embeddings into training data for language models.

This package is pickled by value and shipped with each task, so executors need only its dependencies.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
