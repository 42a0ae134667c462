"""CLI entry point: `python -m peerrank --help`."""

from peerrank.cli import main

if __name__ == "__main__":
    main()
