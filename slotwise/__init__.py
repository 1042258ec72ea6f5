"""slotwise: Spark-native processing of versioned records with overlapping validity.

Forecasts are revised over time and each one is valid over an interval. The
library types the raw feed text, expands intervals onto an hourly grid, keeps
the latest version for every station and slot, flattens the JSON cloud layers
and summarises wind and cloud per slot, then publishes the results to tables
or keeps them current from a stream.

Subpackages:
    functions  column expressions (parsing, layer statistics, labels)
    sources    declared schemas, readers and table sinks
    operators  reusable DataFrame -> DataFrame operators
    plans      batch jobs composed from the operators
    streaming  Structured Streaming jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
