"""NumPy and Arrow kernels that process one bounded batch or block within a task."""
