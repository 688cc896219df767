"""tabreg: regression on large tables with Spark SQL and MLlib.

Validate and clean raw text tables, profile columns, encode and select
features, make repeatable splits and folds, fit and tune linear, tree and
forest regressors, and score and compare them, all as Spark jobs that return
DataFrames.  Airline on-time records are the worked example (see
:mod:`tabreg.spec`).
"""

__version__ = "0.1.0"
