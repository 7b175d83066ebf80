"""Preparing text corpora for language-model training: filter, deduplicate, mix, pack and store.

The operators take and return DataFrames, and :mod:`martwright.llm.jobs` applies them to a dataset.
They share these conventions, in addition to any they document themselves:

- Null text is treated as empty, and text is never truncated, whatever its length.
- A column added by an operator overwrites any input column of that name. No other names are reserved.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
