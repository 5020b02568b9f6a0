"""Structured Streaming jobs.

Each job reads landed files (or a Kafka topic) as a stream, applies the same
operators as its batch twin and writes with exactly-once semantics:

* append outputs go through ``foreachBatch`` into one folder per micro-batch
  id, written in overwrite mode, so a batch replayed after a failure replaces
  its own output instead of adding to it;
* keyed tables kept "up to date in place" are stored as per-batch upserts and
  read as the value from the latest batch per key;
* stateful steps (dedupe, windowed counts, the last forecast per zone) keep
  their state in the checkpoint, bounded by watermarks.
"""
