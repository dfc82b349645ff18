"""Batch jobs that persist their outputs. Each can be safely interrupted and rerun."""
