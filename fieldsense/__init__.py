"""fieldsense: sensor and time-series analytics on Spark.

The library ingests raw sensor and command messages, answers the reading
queries of a field-sensor platform, classifies readings with k-nearest
neighbours, turns predictions into device commands tracked from NEW to
FINISHED, keeps replicated keyed tables, computes dashboard metrics over
latency and counter series, and trains and evaluates small models
(linear, logistic and softmax regression, exact entropy trees, k-means and
dense networks). Every operator is a function from DataFrames to a
DataFrame; jobs in :mod:`fieldsense.plans` read a folder of Parquet tables.
"""

__version__ = "0.1.0"
