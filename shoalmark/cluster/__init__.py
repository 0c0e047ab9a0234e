"""Cluster utilities: shared storage, intermediate tables and balanced partitioning."""
