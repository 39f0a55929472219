"""Analytics operators: DataFrame transformations that do not write their results to storage.

A parameter named ``raw`` takes the unmodified sales export, and one named ``clean`` takes the output
of :func:`tallyard.operators.cleaning.clean_sales`, usually read back from the stored clean table.
"""
