"""Linemill: Spark jobs that turn raw text files into typed tables, reports and models."""

__version__ = "0.1.0"
