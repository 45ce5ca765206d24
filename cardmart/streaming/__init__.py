"""Structured Streaming jobs that keep the mart current as deliveries land.

Every job reads its source with ``readStream`` and handles each micro-batch in
``foreachBatch``. Writes are keyed by the micro-batch id and made once (a replayed batch
reuses what an earlier attempt committed), and progress is recorded in the query's
checkpoint, so a job stopped at any point and restarted resumes after the last committed
batch without losing or repeating work.
"""
