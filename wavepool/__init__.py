"""Harmonize and pool survey waves with inconsistent variable names and codes, using Spark.

``functions`` contains column expressions, ``operators`` and ``models`` contain DataFrame transformations,
``sources`` reads and writes tables, and ``plans`` and ``streaming`` compose them into jobs.
"""

__version__ = "0.1.0"
