"""The entry point for `python -m tillstream` and for `spark-submit`."""

from tillstream.cli import main

main()
