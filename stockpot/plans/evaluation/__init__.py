"""Evaluate recommendation quality."""
