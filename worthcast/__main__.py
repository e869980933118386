"""Entry point for ``python -m worthcast`` and spark-submit."""

import sys

from worthcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
