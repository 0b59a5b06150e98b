"""rivulet: keyed, windowed and enrichment jobs over event tables and streams, on Spark.

Every operator is a plain function from DataFrames to a DataFrame. The same
function serves batch and Structured Streaming input wherever Spark allows it;
planning, partitioning and execution are left to Catalyst and the cluster.

Subpackages:

* ``functions`` - column expressions (tokenizing, delimited fields, text
  rendering, UTF-8 decoding).
* ``sources`` - table, folder, topic and generated inputs.
* ``operators`` - keyed totals and running aggregates, event-time windows,
  window joins and co-groups, lookups and as-of enrichment, sketches.
* ``sinks`` - text, quarantine and topic outputs.
* ``streaming`` - the streaming forms of the operators, with state.
* ``plans`` - end-to-end jobs over the project's tables.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run inside tasks (pandas folds and
# summaries) are shipped by value, so executors need only PySpark, pandas and
# NumPy, not an installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
