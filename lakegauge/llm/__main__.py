"""Runs one corpus query on a folder of tables and writes its whole result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from lakegauge.llm import queries
from lakegauge.session import build_session

QUERIES = (
    queries.page_texts,
    queries.quality_scores,
    queries.rule_verdicts,
    queries.texts_without_boilerplate,
    queries.simhash_groups,
    queries.document_pieces,
    queries.word_batches,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser("lakegauge.llm", description=__doc__)
    parser.add_argument("query", choices=list(queries_by_name))
    parser.add_argument(
        "data_dir", help="the folder that holds the tables as <name>.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](
        build_session(f"lakegauge {args.query}"), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
