"""Scheduled jobs. Each reads and writes a store's tables and is safe to rerun."""
