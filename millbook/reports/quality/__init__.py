"""Warranty, incoming inspection, product test and quality cost reports."""
