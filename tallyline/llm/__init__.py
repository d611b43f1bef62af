"""Operators that turn a crawl into a training corpus for language models.

Nothing else in the library imports this package. Its executor-side code is pickled by value and shipped with the
tasks, so executors need numpy, pyarrow, pandas and pyahocorasick, but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
