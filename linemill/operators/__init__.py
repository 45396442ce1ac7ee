"""Generic, dataset-independent DataFrame transformations."""
