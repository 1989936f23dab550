"""Structured Streaming versions of the jobs.

Sources are folders where files of raw lines land (Parquet files with the same
columns as the batch tables). Every job keeps its progress and state in a
checkpoint folder, so a stopped run resumes without losing or repeating
input. Results go to folders with one sub-folder per micro-batch
(``batch_id=N``); a micro-batch that is re-run after a failure overwrites its
own sub-folder, which makes every write idempotent. Readers in
``linewise.streaming.sinks`` turn those folders into the current table.
"""
