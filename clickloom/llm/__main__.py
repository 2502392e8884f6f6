"""Entry point for ``python -m clickloom.llm``."""

from clickloom.llm.cli import main

main()
