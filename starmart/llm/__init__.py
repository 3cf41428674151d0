"""Operators for preparing language-model training data.

Each module holds one operator with its own interface on DataFrames; `queries`
applies them to the tables `documents`, `pages`, `benchmark`, `labels` and
`embeddings` of a folder. Python parts run inside tasks on Arrow batches; Spark
partitions and shuffles the rows.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their tasks, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
