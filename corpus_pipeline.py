"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the session, the previous stage's output, and the directory of the input tables
(``documents``, ``labels`` and ``benchmark``). All stages but the last preserve the input columns.
Null and empty texts are treated as clean and as duplicates of each other. Empty input produces
empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from gatecast.llm import queries
from gatecast.llm.byte_bpe import encode_documents
from gatecast.llm.credentials import learn_formats, redact_secrets
from gatecast.llm.decontamination import drop_contaminated
from gatecast.llm.simhash import drop_near_duplicates
from gatecast.llm.toxicity import drop_toxic
from gatecast.sources.files import Location
from gatecast.sources.scratch import scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled data in ``sf_dir``."""
    return drop_toxic(
        docs, queries.build_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` without dropping any documents."""
    return redact_secrets(docs, learn_formats(docs))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the byte-level BPE ``ids`` for each document."""
    encoded_df = encode_documents(
        docs.select("doc_id", "text"), queries.load_byte_vocabulary(spark)
    )
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to the shared checkpoint directory, read back for the next stage,
    and deleted only after that stage has written its own output.
    """
    docs = queries.documents(spark, sf_dir)
    previous_checkpoint = None
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        if previous_checkpoint:
            previous_checkpoint.remove()
        docs = spark.read.parquet(path)
        previous_checkpoint = Location(spark, path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="holds documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    run(builder.getOrCreate(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
