"""Entry point for ``python -m cartmood`` and for spark-submit."""

import sys

from cartmood.cli import main

if __name__ == "__main__":
    sys.exit(main())
