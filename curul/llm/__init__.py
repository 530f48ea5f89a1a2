"""Operators that prepare text and embeddings for training language models.

Other input columns pass through regardless of their names, except that an output column replaces an input column of
the same name. Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle the numerical helpers by value so executors need only the dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
