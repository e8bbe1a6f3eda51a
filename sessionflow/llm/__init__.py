"""Preparing text corpora for language-model training.

Each module holds one operator over a ``documents`` or ``pages`` table and the
query that runs it over a stored table.  Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so that executors need
# numpy, pyarrow and the other libraries, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
