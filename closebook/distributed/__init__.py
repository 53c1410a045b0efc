"""Utilities that keep work evenly distributed across the cluster when keys are skewed."""
