"""strata: layered (raw, cleaned, reporting) tables for taxi-trip, GDP and exchange-rate feeds.

The package is a set of plain DataFrame functions.  ``functions`` builds
columns, ``operators`` transforms DataFrames, ``sources`` reads feeds and
writes tables, ``plans`` composes them into the named jobs, and
``streaming`` runs the trip jobs incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
