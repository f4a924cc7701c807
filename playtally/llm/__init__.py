"""Text preprocessing for language model training: archiving, filtering, deduplication, mixing and packing.

Unless documented otherwise, all operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Each row is a separate document, even if it duplicates another row or its `doc_id` is null.
- Columns the operator does not use are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
