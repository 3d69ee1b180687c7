"""Operators that prepare text collections for language-model training.

Each module holds one operator with its own interface; ``jobs`` applies them to a
folder of tables.  Shared helpers: ``frames`` (stored intermediate tables, running
totals and membership filters that work at any size) and ``words`` (hashing of the
words of many texts at once).

Conventions: a *word* is a maximal run of characters other than space, tab, line
feed, vertical tab, form feed and carriage return.  A missing text counts as empty.
"""

import sys

from pyspark import cloudpickle

# Functions for tasks travel with the tasks, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
