"""Batch jobs that move data: extract, scan, stage, merge and repair."""
