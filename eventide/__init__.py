"""eventide: keyed, event-time analytics on Spark DataFrames and streams.

Running and tumbling-window aggregates, window / interval / timeout-pairing
joins, keyed state and event-time timers, routing to side outputs, text and
message-topic pipelines, and SQL functions, all expressed as DataFrame and
Structured Streaming plans.
"""

__version__ = "0.1.0"
