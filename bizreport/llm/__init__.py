"""Corpus operators for language-model training data.

Each module is one operator on a documents table; nothing outside this
subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
