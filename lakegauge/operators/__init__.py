"""Skew-tolerant DataFrame operators that are independent of pricing and task logic."""
