"""Entry point for ``python -m feedweir`` and ``spark-submit``."""

import sys

from feedweir.cli import main

if __name__ == "__main__":
    sys.exit(main())
