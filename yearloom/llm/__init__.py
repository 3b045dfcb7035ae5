"""Text corpus preprocessing for language model training. See README.md in this directory.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors only need this package's dependencies, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
