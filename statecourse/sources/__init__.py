"""Readers and writers for study tables, CSV files, rig exports, stored results and scratch space."""
