"""Run one operator over a folder of tables, and write its result as Parquet to a new folder."""

import argparse

from skyledger import session
from skyledger.llm import queries

_QUERIES = (
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.text_likelihoods,
    queries.deduplicated_lines,
    queries.similar_documents,
    queries.repeat_removals,
    queries.benchmark_leaks,
    queries.secret_spans,
    queries.token_digests,
    queries.piece_digests,
    queries.periodic_runs,
    queries.best_matches,
)


def main() -> None:
    parser = argparse.ArgumentParser(prog="skyledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in _QUERIES:
        name = query.__name__.replace("_", "-")
        help_text = query.__doc__.replace("%", "%%")
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "--data", required=True, help="folder with documents.parquet"
        )
        subparser.add_argument("--target", required=True, help="folder to write to")
        subparser.set_defaults(query=query)
    args = parser.parse_args()
    args.query(session.start(), args.data).write.parquet(args.target)


if __name__ == "__main__":
    main()
