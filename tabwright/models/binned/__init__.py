"""Tree ensembles for large datasets, trained on a table of binned rows and their counts.

MLlib keeps a weight and a node id per row and tree on the executors, and all nodes on the driver. Here a row
takes about one byte per column, no state is stored per row and tree, and the trees are stored as a table.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that the executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
