"""CLI entry point: ``python -m auditloom --help``."""

from auditloom.cli import main

main()
