"""CLI entry point for ``python -m linkledger`` or ``spark-submit``."""

from linkledger.cli import main

if __name__ == "__main__":
    main()
