"""Query patterns that preserve parallelism under data skew."""
