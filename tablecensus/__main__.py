"""CLI entry point for ``python -m tablecensus`` and spark-submit."""

import sys

from tablecensus.cli import main

if __name__ == "__main__":
    sys.exit(main())
