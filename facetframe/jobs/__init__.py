"""Batch jobs on stored collections. Each ends with one commit per table and is safe to rerun after an interruption."""
