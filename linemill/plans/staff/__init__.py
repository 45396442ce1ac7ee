"""Pipelines for JSON Lines staff records and their departments."""
