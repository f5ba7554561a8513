"""Run a predefined corpus query: `python -m shelftally.llm --help`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelftally.llm import queries
from shelftally.session import build_session

QUERIES = (
    queries.benchmark_contamination,
    queries.deduplicated_lines,
    queries.document_languages,
    queries.exact_duplicates,
    queries.license_findings,
    queries.near_duplicate_classes,
    queries.packed_pieces,
    queries.quality_grades,
    queries.stored_tokens,
    queries.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, and write or print its result."""
    parser = argparse.ArgumentParser(
        prog="shelftally.llm", description="Prepare text for training on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.splitlines()[0],
            description=query.__doc__,
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with the documents, benchmark and labels tables",
        )
        subparser.add_argument(
            "--output", help="new folder to write Parquet to, instead of printing"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    result_df = options.query(
        SparkSession.getActiveSession() or build_session(), options.data
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
