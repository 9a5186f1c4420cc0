"""Structured Streaming jobs.

Every job reads a replayable source (a log topic or files landing in a
folder), applies the same column transforms as the batch jobs, and writes
through ``foreachBatch`` or a file sink with a checkpoint.  Batch-local
results (word counts, per-batch scores) are computed inside each micro-batch,
so no running state is kept.  Outputs of ``foreachBatch`` jobs are keyed by
``(run_id, batch_id)`` partitions that each micro-batch replaces, which makes
a replayed micro-batch overwrite its earlier output.
"""
