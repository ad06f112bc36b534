"""Entry point for ``python -m filingdesk`` and for ``spark-submit``."""

import sys

from filingdesk.cli import main

if __name__ == "__main__":
    sys.exit(main())
