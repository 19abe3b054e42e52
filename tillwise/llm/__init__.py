"""Text corpus preprocessing for language model training: filtering, deduplication, formatting and layout.

Each operator has its own module and accepts any DataFrame with the columns it documents.
``tillwise.llm.jobs`` applies the operators to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
