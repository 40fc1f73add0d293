"""Structured Streaming jobs with resumable progress, and the batch-at-a-time
merge of daily traffic totals."""
