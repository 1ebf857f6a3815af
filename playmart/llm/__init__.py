"""Training corpus preparation: text extraction, filtering, scoring, deduplication and packing.

The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
