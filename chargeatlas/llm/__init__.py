"""Operators that prepare a text corpus for training a language model.

Documents are rows with a ``doc_id`` and a ``text``. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle the per-batch code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
