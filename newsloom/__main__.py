"""CLI entry point for ``python -m newsloom`` and ``spark-submit``."""

from newsloom.cli import main

if __name__ == "__main__":
    main()
