"""Operators for preparing text corpora: scans, filters, near-duplicates, search and models.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to the ``documents``, ``embeddings``, ``benchmark`` and ``labels`` tables of a folder.
Functions that run inside Spark tasks are shipped by value, so workers need not
have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
