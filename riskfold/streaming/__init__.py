"""Structured Streaming jobs that keep tables current as files arrive.

All three jobs read files with a declared schema, process each micro-batch
with ``foreachBatch`` and write idempotently, so a batch replayed after a
failure (same epoch id, same rows) changes nothing. Progress is kept in the
checkpoint folder given to each job; restarting with the same folder resumes
where the last committed batch ended.
"""
