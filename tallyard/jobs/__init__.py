"""Idempotent batch jobs that apply operators and write the results to a warehouse."""
