"""Structured Streaming jobs over the raw message feed.

Every job reads the feed with a declared schema, deduplicates messages on
(topic, slot, seq) with streaming state, and keeps its progress in a
checkpoint, so it can stop and resume without losing or repeating messages.
Per-message rules (validity, lateness limits) are evaluated on the message
alone, which makes every result independent of how the feed is cut into
micro-batches.
"""
