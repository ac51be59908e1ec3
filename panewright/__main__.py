"""Entry point for ``python -m panewright``."""

from panewright.cli import main

main()
