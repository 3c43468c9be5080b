"""Run one of the text queries over a data folder, and show its first rows or write them all to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from linkledger.llm import queries
from linkledger.operators.scratch import scratch_scope
from linkledger.session import build_session

NAMES = (
    *(
        "surrogate_texts",
        "benchmark_leaks",
        "line_quality",
        "url_verdicts",
        "secret_spans",
    ),
    *(
        "license_labels",
        "page_languages",
        "piece_round_trip",
        "simhash_groups",
        "pseudo_likelihoods",
    ),
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="linkledger.llm", description=__doc__)
    parser.add_argument("name", choices=NAMES)
    parser.add_argument("--source", required=True, help="the folder of the tables")
    parser.add_argument("--target", help="the folder to write to")
    args = parser.parse_args(argv)
    with scratch_scope():
        df = getattr(queries, args.name)(build_session(), args.source)
        if args.target:
            df.write.parquet(args.target)
        else:
            df.show(truncate=40)


if __name__ == "__main__":
    main()
