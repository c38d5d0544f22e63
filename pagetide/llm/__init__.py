"""Operators on text corpora for language-model training data.

Each module holds one operator on DataFrames; ``queries`` applies them with
production parameters to the tables of a folder. The Python functions of this
package travel with the jobs, so executors need no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
