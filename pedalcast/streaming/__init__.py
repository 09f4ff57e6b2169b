"""Structured Streaming jobs that update the tables incrementally as files arrive.

Trips can arrive months late and must still be counted, so no watermark could safely evict streaming
state. The stored tables hold the state instead: each micro-batch is reduced and written without
rewriting existing rows, so the write is no larger than the batch. Every write is either idempotent
or uses the batch ID as an idempotency token, so a batch replayed on restart counts exactly once.
"""
