"""Readers and writers for trip tables, trip CSV files and trip topics."""
