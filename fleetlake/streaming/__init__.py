"""Structured Streaming forms of the loop.

Streams read the same tables as files arrive (``stream_table``), keep their
progress and state in a checkpoint folder, and write idempotently: file sinks
use Spark's commit log, and ``foreachBatch`` sinks write each micro-batch to
its own ``batch_id=<n>`` folder with overwrite, so a batch replayed after a
failure replaces its own output. Results that later input can revise (a late
frame changes its successors' speed drop, a newer event version moves an
event) are kept as versioned rows; ``read_latest`` returns the current state.
"""
