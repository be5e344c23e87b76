"""Operators that prepare a text corpus for training language models.

Each module defines one DataFrame operator, and :mod:`rollvault.llm.queries` applies them to directories of
tables. Nothing else in the library depends on this package.

All operators handle edge cases the same way. Null text is treated as an empty string. Operators that compare
rows require unique ids, so they drop rows with a null id and deduplicate by id, keeping the maximum content
value. Row-wise operators return a result for every input row. Unused input columns are ignored, and are
overwritten if the operator adds a column with the same name. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
