"""CLI entry point. Run ``python -m sunledger``, or pass this file to ``spark-submit``."""

import sys

from sunledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
