"""Pipelines for a film catalogue ingested from TSV files of titles, crew and ratings."""
