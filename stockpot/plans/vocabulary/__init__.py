"""Analyze ingredient token frequency, spelling and co-occurrence."""
