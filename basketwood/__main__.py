"""CLI entry point for ``python -m basketwood`` and ``spark-submit``."""

from basketwood.cli import main

main()
