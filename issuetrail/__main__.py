"""CLI entry point. Run with `python -m issuetrail`, or pass this file to spark-submit."""

from issuetrail.cli import main

main()
