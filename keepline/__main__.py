"""CLI entry point. Run ``python -m keepline --help``, or pass this file to ``spark-submit``."""

from keepline.cli import main

if __name__ == "__main__":
    main()
