"""Writers for job outputs, catalog tables and incrementally maintained tables.

These writers never delete or overwrite files.
"""
