"""Entry point for `python -m platebook` and for `spark-submit`."""

import sys

from platebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
