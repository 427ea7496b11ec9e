"""Entry point for the `tillstream` command-line interface."""

import logging
from collections.abc import Sequence

from tillstream.cli.arguments import build_parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the command-line arguments by default) and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    options.command(options)
