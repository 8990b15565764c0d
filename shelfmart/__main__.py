"""CLI entry point for ``python -m shelfmart`` and spark-submit."""

import sys

from shelfmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
