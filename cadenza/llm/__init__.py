"""Text and vector operators for preparing language-model training corpora.

Every operator takes DataFrames and column names and keeps whole tables in
Spark; :mod:`cadenza.llm.jobs` applies each to the standard corpus tables.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Tasks receive these functions with their code, so executors need no copy of the package.
register_pickle_by_value(sys.modules[__name__])
