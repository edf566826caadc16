"""Entry point for `python -m barvault` and for `spark-submit`."""

import sys

from barvault.cli import main

if __name__ == "__main__":
    sys.exit(main())
