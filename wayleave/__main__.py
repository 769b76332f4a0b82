"""Command-line entry point: `python -m wayleave --help`."""

from wayleave.cli import main

if __name__ == "__main__":
    main()
