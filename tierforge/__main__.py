"""CLI entry point for ``python -m tierforge``."""

from tierforge.cli import console

if __name__ == "__main__":
    console()
