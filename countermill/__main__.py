"""CLI entry point for ``python -m countermill`` and ``spark-submit``."""

from countermill.cli import main

if __name__ == "__main__":
    main()
