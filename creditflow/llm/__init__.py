"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its executor-side code is pickled by value with each job,
so executors need numpy, pyarrow and sentencepiece installed, but not creditflow itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
