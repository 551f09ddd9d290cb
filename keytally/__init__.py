"""keytally: keyed rollups, period comparisons and text profiles on Spark DataFrames.

Every operator is a function that takes and returns a ``DataFrame`` or a ``Column``
built from ``pyspark.sql.functions``, so Catalyst plans, prunes and pushes down
through all of them.  Sub-packages:

* ``functions``  column expressions (count parsing, Java string hash, UTF-16 length,
  address tokens, date parsing and shifting) and their SQL registration
* ``sources``    collector line parsing, table readers and text sinks
* ``operators``  aggregates, ordering/placement and row transforms
* ``plans``      end-to-end jobs over the activity, learner and sales tables
* ``streaming``  the same jobs kept current over file streams
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions defined in this package (user-function examples, the pandas aggregates
# and the streaming state function) travel to Python workers by value, so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
