"""Spark ML models, each evaluated on holdout data against a simple baseline.

Sales lines are first aggregated to a few rows per customer or product. Those rows are checkpointed,
so training iterations do not recompute the cleaning steps and can tolerate executor loss.
"""
