"""CLI entry point for ``python -m taskloom`` and ``spark-submit``."""

from taskloom.cli import main

if __name__ == "__main__":
    main()
