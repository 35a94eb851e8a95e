"""CLI entry point for ``python -m skyproof`` and ``spark-submit``."""

from skyproof.cli import main

if __name__ == "__main__":
    main()
