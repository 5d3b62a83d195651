"""Structured Streaming versions of the roster jobs.

Each job reads its table as a file stream, keeps its progress (and, for the
aggregations, its state) under a checkpoint folder, and writes every
micro-batch through ``foreachBatch`` into folders named by the batch, which
are overwritten when a batch is replayed, so a restart from the checkpoint
neither loses nor repeats rows.
"""
