"""Shared column expressions for flow data: labels, timestamps, missing values and logits."""
