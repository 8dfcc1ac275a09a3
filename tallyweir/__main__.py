"""CLI entry point. Run ``python -m tallyweir`` or pass this file to ``spark-submit``."""

from tallyweir.cli import main

if __name__ == "__main__":
    main()
