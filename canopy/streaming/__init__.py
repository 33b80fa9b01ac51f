"""Structured Streaming versions of the landing job and the running counts.

Every query here takes a streaming frame of Kafka frames (from Kafka or a
file source) and a checkpoint folder.  Sinks are either Spark's file sink,
which commits each micro-batch exactly once through its metadata log, or
``foreachBatch`` writers that overwrite a folder keyed by the batch id, so
a replayed batch replaces its own output instead of adding to it.
"""
