"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents. An operator keeps
the columns of its input and adds its own; an input column with the name of
a result column gives way to it.
"""

import sys

from pyspark import cloudpickle

# Shipped by value so Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
