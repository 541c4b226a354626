"""Command-line entry point for ``python -m candleflow`` and ``spark-submit``."""

from candleflow.cli import main

if __name__ == "__main__":
    main()
