"""Transformations that turn a document corpus into training data for language models.

Each takes a DataFrame with `doc_id` and `text` columns. Those that add columns overwrite any existing column
of the same name and pass all others through. An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
