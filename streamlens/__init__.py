"""streamlens: Spark-native analytics for text and flight-telemetry streams.

Operators are plain ``DataFrame -> DataFrame`` functions that work on batch
tables and on Structured Streaming sources alike.  ``streamlens.streaming``
runs them as restartable streaming queries with durable, checkpointed
outputs; ``streamlens.plans`` wires them into the ready-made jobs.
"""

__version__ = "0.1.0"
