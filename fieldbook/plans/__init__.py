"""Whole jobs and named queries composed from operators."""
