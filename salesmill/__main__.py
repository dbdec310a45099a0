"""Entry point of ``python -m salesmill``."""

from salesmill.cli import main

main()
