"""Operators that prepare a text corpus for training a language model: filter, deduplicate, tokenize and pack.

Documents are rows with a ``text`` column and, for operators that compare documents, an integer ``doc_id``. Null text is
treated as empty. Operators that add columns overwrite input columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
