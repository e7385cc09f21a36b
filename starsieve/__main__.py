"""CLI entry point for ``python -m starsieve`` and ``spark-submit``."""

from starsieve.cli import main

if __name__ == "__main__":
    main()
