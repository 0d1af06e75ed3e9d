"""CLI entry point: run `python -m pledgemart` or pass this file to `spark-submit`."""

from pledgemart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
