"""CLI entry point for ``python -m nightrate`` and ``spark-submit``."""

from nightrate.cli import main

if __name__ == "__main__":
    main()
