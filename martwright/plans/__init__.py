"""Warehouse pipeline jobs: stage, validate, load, apply changes, rebuild and publish."""
