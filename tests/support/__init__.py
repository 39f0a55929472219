"""Helpers for building input rows and comparing results."""
