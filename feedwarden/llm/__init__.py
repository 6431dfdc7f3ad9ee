"""Text corpus preparation for language model training: filtering, deduplication, archiving and mixing.

Documents are rows with an integer `doc_id` and a `text`. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
