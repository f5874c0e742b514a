"""Entry point for ``python -m basketry`` and spark-submit."""

import sys

from basketry.cli import main

if __name__ == "__main__":
    sys.exit(main())
