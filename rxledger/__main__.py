"""CLI entry point for ``python -m rxledger`` and ``spark-submit``."""

from rxledger.cli import main

if __name__ == "__main__":
    main()
