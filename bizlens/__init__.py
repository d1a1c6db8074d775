"""bizlens: business-table and time-series analytics as Spark DataFrame operators.

The package turns raw sales, housing and HR extracts into cleaned tables,
reports, model comparisons, forecasts, anomaly flags and segments.  Every
operator takes and returns a ``pyspark.sql.DataFrame``; column names are
arguments, so the operators are not tied to one dataset.  Dataset-bound jobs
live in :mod:`bizlens.plans`, streaming jobs in :mod:`bizlens.streaming`.
"""

__version__ = "0.1.0"
