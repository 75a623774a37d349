"""riskframe: credit-default feature engineering, profiling and scoring on Apache Spark.

The library turns a table of loan applications plus two per-applicant history
tables (outside debts and earlier applications) into one model-ready row per
application, profiles and selects columns, trains boosted trees with Spark MLlib,
scores new applications and explains the scores.  Every operator is a function
from DataFrame to DataFrame; only small results (per-column statistics, tree
structures) ever reach the Spark driver.
"""

__all__ = ["config"]

# Functions that run inside Spark tasks (NumPy kernels in mapInArrow) are
# shipped by value, so executors need no installed copy of this package.
import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
