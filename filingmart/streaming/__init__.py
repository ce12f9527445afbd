"""Structured Streaming jobs over arriving deliveries.

Every job keeps its progress in a checkpoint folder and can be stopped and
restarted at any time without losing or repeating rows:

* stateless jobs append to a file sink, whose commit log makes every
  micro-batch's files visible exactly once, or write each micro-batch's
  output under its batch id, overwritten on replay;
* aggregations either keep Spark's own state (complete output rewritten per
  batch) or write one partial aggregate per micro-batch under its batch id,
  overwriting on replay, and fold the partials when read;
* the current submission table is merged per batch into versioned snapshots.
"""
