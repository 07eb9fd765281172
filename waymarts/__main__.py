"""CLI entry point for ``python -m waymarts`` and ``spark-submit``."""

from waymarts.cli import main

if __name__ == "__main__":
    main()
