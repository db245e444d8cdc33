"""Command-line interface for the corpus operators."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gatecast.llm import queries

QUERIES = {
    query.__name__: query
    for query in (
        queries.toxicity_scores,
        queries.simhash_groups,
        queries.benchmark_leaks,
        queries.secret_spans,
        queries.personal_data_spans,
        queries.document_languages,
        queries.byte_bpe_digests,
        queries.token_file_digests,
        queries.hilbert_shards,
        queries.embedding_neighbours,
    )
}


def build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"{name}: {query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        "gatecast.llm",
        description="Apply a corpus operator to a folder of tables.",
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    parser.add_argument(
        "tables", help="holds documents, labels, benchmark and embeddings"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    parser.set_defaults(run=_write_result)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"gatecast {args.query}")
    args.run(builder.config("spark.ui.enabled", "false").getOrCreate(), args)


def _write_result(spark: SparkSession, args: argparse.Namespace) -> None:
    QUERIES[args.query](spark, args.tables).write.parquet(args.output)
