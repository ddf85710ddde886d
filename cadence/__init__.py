"""cadence: weekly customer activity scores from a banking app's event log, on Spark.

The package turns the raw event log into per-event features, point-in-time observation
windows and a bounded activity score per customer and Monday, and adds profiling, data
quality, publishing, late-data and streaming jobs around that chain.

Layout:
    sources    readers, typed ingest with quarantine, table storage
    functions  column-expression helpers (time arithmetic, clamp folds, hashing, text)
    operators  DataFrame operators (features, deltas, scoring, profiling, ...)
    plans      jobs over a data root, each returning a DataFrame
    streaming  Structured Streaming jobs over a landing folder
"""

__version__ = "0.1.0"
