"""DataFrame operators of the price-panel workload."""
