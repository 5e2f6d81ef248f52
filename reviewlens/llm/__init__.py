"""Preparing text corpora for training language models.

Each module holds one operator; `jobs` applies them to a folder of corpus tables. Functions sent
to executors travel by value, so the executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
