"""Entry point for `python -m merchflow` and for `spark-submit`."""

import sys

from merchflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
