"""Batch jobs that read tables, publish to stores, and are safe to rerun after an interruption."""
