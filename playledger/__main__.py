"""Command-line entry point."""

from playledger.cli import main

main()
