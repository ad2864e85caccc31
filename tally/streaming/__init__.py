"""Structured Streaming jobs: reporting streams, command log and replication lag.

Every stream writes through ``foreachBatch``. Each micro-batch attempt goes to
its own folder and becomes visible through a commit marker; readers take the
newest committed attempt of each batch, so the at-least-once delivery of
micro-batches never duplicates rows and nothing is overwritten. Offsets are
checkpointed for restart.
"""
