"""The entry point for ``python -m tableferry`` and for ``spark-submit``."""

import sys

from tableferry.cli import main

if __name__ == "__main__":
    sys.exit(main())
