"""Operators for preparing language-model training text.

Each module holds one operator with its own general interface; `queries`
applies them to whole tables. Nothing else in the library imports this
subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors whole, so these need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
