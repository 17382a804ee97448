"""Operations that prepare text for language-model training.

Each module holds one operation as functions from DataFrames to DataFrames;
``contrail.llm.queries`` applies them to the ``documents`` and ``pages`` tables.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code along, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
