"""Text corpus preparation for language model training: filtering, deduplication and packing.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``, and handles
edge cases the same way:

- Null text is treated as empty. Text is never truncated, regardless of length.
- Invalid UTF-8 bytes are treated as U+FFFD in character-level operations.
- A null ``doc_id`` sorts last. Rows with the same ID are ordered by a hash of their text, so
  results do not depend on input partitioning.
- Empty input produces empty output.
- Other columns are never read. Operators that return their input rows pass those columns through,
  but overwrite any whose name matches an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
