"""LLM training data preparation: extract, filter, deduplicate, mix and tokenize text.

All operators follow these conventions:

- Columns an operator does not use pass through, regardless of name. An input column with the same
  name as an output column is overwritten.
- Null text is treated as an empty string, and empty input produces empty output.
- Ids may be null or duplicated. Where order matters, documents are sorted by id (nulls last) and
  then by text hash, so results do not depend on partitioning.
"""

from pyspark import cloudpickle

import starmart

# Pickle the package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(starmart)
