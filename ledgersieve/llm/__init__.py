"""Prepare text and embeddings for training language models.

Documents are rows with ``doc_id`` and ``text`` columns; embeddings are rows with ``vec_id`` and
``embedding`` columns. Operators that add columns overwrite existing columns of the same name and
preserve all others. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
