"""Run a built-in corpus job: `python -m tillstream.llm JOB DATA_DIR OUTPUT`."""

from argparse import ArgumentParser

from tillstream.llm import jobs
from tillstream.session import build_session

_JOBS = (
    jobs.predicted_languages,
    jobs.quality_verdicts,
    jobs.toxicity_scores,
    jobs.deduplicated_lines,
    jobs.near_duplicate_groups,
    jobs.repeated_substrings,
    jobs.nearest_neighbours,
    jobs.dropout_encodings,
    jobs.packed_documents,
)


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m tillstream.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
