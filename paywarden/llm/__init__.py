"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented otherwise:

- null text is treated as empty, and long texts are never truncated;
- words are delimited by ASCII whitespace;
- other columns do not affect the result, regardless of their names and values;
- empty input produces an empty result with the same output schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
