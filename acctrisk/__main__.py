"""Entry point for ``python -m acctrisk`` and for spark-submit."""

import sys

from acctrisk.cli import main

if __name__ == "__main__":
    sys.exit(main())
