"""Maintenance reports on machines, repairs and repair hours."""
