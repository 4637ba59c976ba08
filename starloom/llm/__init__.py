"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

All operators follow the same input conventions:

- Null text is treated as an empty string, and long texts are never truncated.
- Operators that add columns overwrite input columns of the same name and pass the others through unchanged. Operators
  that return a new table read only the specified columns.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
