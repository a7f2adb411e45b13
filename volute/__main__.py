"""Entry point for `python -m volute` and for `spark-submit`."""

import sys

from volute.cli import main

if __name__ == "__main__":
    sys.exit(main())
