"""CLI entry point. Run with `python -m smeltlake`, or pass this file to `spark-submit`."""

from smeltlake.cli import main

if __name__ == "__main__":
    main()
