"""Structured Streaming jobs over a replayable feed of posts.

A feed is a folder that receives Parquet files in arrival order. Each job keeps its
progress and state in a checkpoint folder of its own and writes every micro-batch to its
own sub-folder of the output (``batch_id=<n>``), replacing it if the batch is replayed
after a failure, so a restart neither loses nor repeats rows.
"""
