"""CLI entry point for ``python -m tidytill`` and ``spark-submit``."""

from tidytill.cli import main

if __name__ == "__main__":
    main()
