"""Vectorized kernels that process one bounded-size batch of rows at a time."""
