"""Readers for delivered price files and the stored tables of the workload."""
