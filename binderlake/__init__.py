"""Trading-card catalog and price analytics on Apache Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``sources`` readers and
writers, ``plans`` the batch jobs and analyses, and ``streaming`` their streaming counterparts.
"""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side helpers by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
