"""Readers and writers for tables, CSV deliveries, saved models and reports."""
