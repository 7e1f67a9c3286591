"""CLI entry point for ``python -m ledgerlake`` and spark-submit."""

from ledgerlake.cli import configure_logging, main

if __name__ == "__main__":
    configure_logging()
    main()
