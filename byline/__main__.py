"""CLI entry point for ``python -m byline`` and ``spark-submit``."""

from byline.cli import main

if __name__ == "__main__":
    main()
