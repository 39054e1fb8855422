"""Command-line entry point for corpus reports: ``python -m reelwise.llm <report> <data folder> [options]``."""

from reelwise.cli import main
from reelwise.commands import discover_commands
from reelwise.llm import queries

if __name__ == "__main__":
    main(commands=discover_commands(queries))
