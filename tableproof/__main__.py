"""CLI entry point. Run `python -m tableproof`, or submit this file to a cluster."""

import sys

from tableproof.cli import main

if __name__ == "__main__":
    sys.exit(main())
