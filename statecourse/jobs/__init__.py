"""Idempotent batch jobs that write tables. Each can be rerun after a failure without losing or duplicating rows."""
