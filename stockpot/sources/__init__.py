"""Readers and writers for input tables, CSV deliveries, stored tables, models and exports."""
