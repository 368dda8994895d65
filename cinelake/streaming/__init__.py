"""Structured Streaming jobs over the ratings topic and tag files.

Every job reads its source as a stream, writes through an exactly-once sink
and keeps its progress in a checkpoint of its own, so it can be stopped
after any micro-batch and restarted without losing or doubling rows.
Bounded runs use ``trigger(availableNow=True)``: process what is present,
then stop.
"""
