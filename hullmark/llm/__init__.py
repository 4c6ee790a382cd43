"""Operators that turn raw text into LLM training data. The rest of the library does not depend on this package.

*Documents* are rows with an integer ``doc_id`` and a ``text`` column; some operators also require ``source``. A *word*
is a run of characters other than ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
