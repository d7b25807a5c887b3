"""Corpus preparation for language-model training: filtering, deduplication, mixing and packing.

The operators take a DataFrame of documents with ``doc_id`` and ``text``; quality rules and mixing
also read ``lang`` and ``source``. All operators handle edge cases the same way:

- Rows with a null ``doc_id`` can't be referenced and are dropped.
- Null text is treated as an empty string. Text is never truncated, whatever its length.
- A null ``lang`` or ``source`` forms its own group.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result. Operators that return documents pass them through, except
  that an output column overwrites an input column of the same name.

Each operator documents how it handles ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle the batch functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
