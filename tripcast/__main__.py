"""CLI entry point. Run ``python -m tripcast --help``, or pass this file to spark-submit."""

from tripcast.cli import main

if __name__ == "__main__":
    main()
