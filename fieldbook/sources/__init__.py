"""Readers of delivered tables, header resolution and fingerprints."""
