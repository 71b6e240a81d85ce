"""Naive row-by-row reference implementations of the jobs that have no SQL reference query."""
