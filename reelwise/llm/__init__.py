"""Operators that prepare a text corpus for language-model training. Nothing else in the library depends on them.

They share these conventions:

* Null text is treated as empty, and empty input produces empty output.
* Each input row is a separate document, even if its id is null or duplicated.
* Operators read only the columns they reference. When an operator appends columns, the others pass through, and an
  input column with the same name as an output column is overwritten.
* A task holds a few megabytes of text at a time, or a single document if that is larger. Text is never truncated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with each job and does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
