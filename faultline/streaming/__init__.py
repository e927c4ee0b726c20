"""Structured Streaming jobs: records cleaned, scored, ingested and merged as they arrive.

Every job keeps its progress in a checkpoint folder and writes through a
sink that is exactly-once on restart: the file sink's commit log, or
``foreachBatch`` overwriting a folder named by the batch id, so a replayed
batch replaces its own output instead of adding to it.
"""
