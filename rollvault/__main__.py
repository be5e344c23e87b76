"""CLI entry point for ``python -m rollvault`` and ``spark-submit rollvault/__main__.py``."""

import sys

from rollvault.cli import main

if __name__ == "__main__":
    sys.exit(main())
