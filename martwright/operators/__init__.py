"""Skew-tolerant DataFrame operators with no business logic."""
