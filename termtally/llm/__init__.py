"""Training-data operators over document, page, conversation and vector tables.

Each module holds one operator with a general interface (it takes a DataFrame
and column names); ``queries`` applies them to whole tables.  Functions that run
inside tasks are shipped with the job, so executors need not have this
package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
