"""Incrementally maintained tables. Every step is idempotent, so batches can be replayed safely."""
