"""DataFrame transformations. None modify stored tables; some checkpoint intermediate results to scratch space."""
