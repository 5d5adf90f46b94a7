"""Operators that prepare text and embeddings for training language models.

Text operators read the columns `doc_id` (an integer) and `text`; vector operators read `vec_id`
and `embedding`. All other columns are ignored, whatever their names, and rows with a null id are
dropped. Intermediate tables are written under `spark.checkpoint.dir`, so losing an executor only
requires rerunning its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
