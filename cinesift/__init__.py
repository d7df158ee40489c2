"""Catalog quality, diversity and feature analytics on Spark.

Every operator takes and returns DataFrames. Job functions in
``cinesift.plans`` read the catalog tables from a folder and return the
result of one named analysis.
"""

__version__ = "0.1.0"
