"""CLI entry point for ``python -m viewrank`` and ``spark-submit``."""

from viewrank.cli import main

if __name__ == "__main__":
    main()
