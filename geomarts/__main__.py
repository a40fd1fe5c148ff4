"""CLI entry point for ``python -m geomarts`` and ``spark-submit``."""

from geomarts.cli import main

if __name__ == "__main__":
    main()
