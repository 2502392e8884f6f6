"""Prepare a text corpus for LLM training: scanning, deduplication, mixing and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text``, and all follow the same rules:

* Null text is treated as an empty string, and text is never truncated.
* A null ``doc_id`` is a valid ID, but sorts last when breaking ties.
* An empty input produces an empty result with the usual schema.
* Extra columns never affect the result, whatever their names. A passthrough column with the same
  name as an output column is overwritten.

Each operator's docstring describes how it handles empty text, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
