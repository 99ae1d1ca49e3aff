"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, ``docs`` has an integer ``doc_id`` and a string ``text``. Reports return only their
documented columns and filters preserve the input schema, so extra input columns cannot cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
