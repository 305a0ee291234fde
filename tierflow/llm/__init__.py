"""LLM training data preparation: corpus cleaning, deduplication, scoring, mixing and layout.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Operators return every input row and pass other columns through unchanged. An output column replaces an input column
  of the same name, and no other name collisions can occur.
- Null text is treated as an empty string, and empty input produces an empty result with the usual schema.
- Ids should be unique, but null and duplicate ids are accepted. Null ids sort last.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
