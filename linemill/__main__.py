"""CLI entry point for ``python -m linemill`` and ``spark-submit``."""

from linemill.cli import main

main()
