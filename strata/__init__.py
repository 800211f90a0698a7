"""strata: a layered sales warehouse (raw -> silver -> gold -> reports) built on Spark DataFrames.

Sub-packages:
    sources    table schemas, raw table readers, CSV extract parsing
    functions  column helpers with warehouse semantics (month boundaries, truncating division, ...)
    operators  reusable DataFrame -> DataFrame building blocks (cleansers, keys, checks)
    plans      the warehouse itself: silver, gold, exploration, analytics, reports, quality, loads
    streaming  incremental cleansing of order lines with Structured Streaming
"""

DEFAULT_AS_OF = "2025-01-01"
