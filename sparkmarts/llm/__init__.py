"""Text preprocessing for LLM training: extraction, filtering, deduplication, decontamination, packing and sharding.

Nothing else in the library imports this package. Its operators share these conventions:

* Null text is treated as empty, each duplicate row is processed, and empty input produces empty output.
* Columns that an operator does not reference do not affect its result. Operators that add columns preserve the input
  columns, overwriting any that share a name with an output column.
* Texts are never truncated. Python tasks process bounded chunks, so memory usage depends on the longest document
  rather than the corpus size.
* An input may be evaluated more than once, so materialize it if it is expensive to compute or non-deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
