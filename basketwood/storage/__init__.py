"""Storage for results: scratch space, published job runs and versioned tables."""
