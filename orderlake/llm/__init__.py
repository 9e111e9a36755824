"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Every operator processes texts of any length without truncation and returns no rows for empty input. Operators that
return their input rows preserve all other columns, regardless of name, and overwrite only their documented outputs.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
