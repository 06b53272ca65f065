"""Utilities for distributing work across the cluster and tolerating executor loss."""
