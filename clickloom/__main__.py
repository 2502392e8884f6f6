"""Entry point for ``python -m clickloom``."""

from clickloom.cli import main

main()
