"""fieldbook: Spark-native analytics for agricultural production panels.

Subpackages:
  functions  column expressions for cleaning text and the reference tables
  sources    readers of the delivered tables, header resolution, fingerprints
  operators  DataFrame-to-DataFrame operators (ingest, roll-ups, ranking, models, ...)
  plans      whole jobs composed from operators, one function per named query
  streaming  incremental versions of ingestion and roll-ups on Structured Streaming
"""

__version__ = "0.1.0"
