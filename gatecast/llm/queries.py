"""Queries that run each corpus operator on a full table in a folder, with production settings.

Large outputs such as token ids and spans are summarised as counts and digests for comparison
between runs. Call the operators directly to get the full outputs.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    crc32,
    expr,
    greatest,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    zeroifnull,
)

from gatecast.llm import credentials, personal_data
from gatecast.llm.byte_bpe import ByteBpe, decode_ids, encode_documents
from gatecast.llm.decontamination import with_leaks
from gatecast.llm.language import train_language_model, with_languages
from gatecast.llm.neighbours import nearest_neighbours
from gatecast.llm.sharding import assign_shards
from gatecast.llm.simhash import near_duplicate_groups
from gatecast.llm.spans import format_spans
from gatecast.llm.token_files import read_token_files, write_token_files
from gatecast.llm.toxicity import ToxicityModel, train_toxicity_model, with_toxicity
from gatecast.sources.folders import TableFolder
from gatecast.sources.scratch import scratch_path

QUERY_EVERY, NEIGHBOURS = 100, 10
SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
TOXICITY_THRESHOLD = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return TableFolder(spark, data_dir).read(name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if there are too few files to use all cores."""
    df = table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return df.repartition(parallelism) if 2 * len(df.inputFiles()) < parallelism else df


def held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out from training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def load_byte_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> ByteBpe:
    return ByteBpe.load(spark, _resolve_tokenizer_file(tokenizer_dir, BYTE_RANKS_FILE))


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out set."""
    labels_df = table(spark, data_dir, "labels").filter(~held_out())
    return train_toxicity_model(_read_texts(spark, data_dir), labels_df)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest other embeddings for each embedding whose id is divisible by 100."""
    vectors_df = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    queries_df = vectors_df.filter(col("vec_id") % QUERY_EVERY == 0).toDF(
        "query_id", "embedding"
    )
    return nearest_neighbours(vectors_df, queries_df, NEIGHBOURS)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 byte-balanced shards, clustered by language, source and length.

    Adding a shard shifts every range on the Hilbert curve, so ``grown_shard`` is null.
    """
    layout_df = assign_shards(
        table(spark, data_dir, "documents"), SHARD_DIMENSIONS, SHARDS, "bytes"
    )
    balance_by = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return layout_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_by,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    bpe = load_byte_vocabulary(spark, tokenizer_dir)
    decoded_df = decode_ids(
        encode_documents(_read_texts(spark, data_dir), bpe, packed=True), bpe
    )
    return decoded_df.select(
        "doc_id",
        expr("length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest of the rule matches."""
    spans_df = personal_data.with_personal_data(_read_texts(spark, data_dir))
    return _span_report(spans_df, personal_data.RULE_KINDS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_digests(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output = output or scratch_path(spark, "tokens")
    tokenizer_path = _resolve_tokenizer_file(tokenizer_dir, WORD_TOKENIZER_FILE)
    write_token_files(_read_texts(spark, data_dir), output, tokenizer_path, END_ID)
    tokens_df = read_token_files(spark, output, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and number of language switches."""
    model = train_language_model(documents(spark, data_dir).filter(~held_out()))
    num_switches = greatest(size("spans") - 1, lit(0)).alias("switches")
    return with_languages(_read_texts(spark, data_dir), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", num_switches
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, item count, max similarity and spans."""
    leaks_df = with_leaks(
        _read_texts(spark, data_dir), table(spark, data_dir, "benchmark")
    )
    spans = transform("leaks", lambda leak: leak.withField("kind", leak["item_id"]))
    return leaks_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        zeroifnull(array_max("leaks.similarity")).alias("similarity"),
        format_spans(spans).alias("item_spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the rule matches."""
    texts_df = _read_texts(spark, data_dir)
    spans_df = credentials.with_secrets(texts_df, credentials.learn_formats(texts_df))
    return _span_report(spans_df, credentials.RULE_KINDS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the threshold."""
    scored_df = with_toxicity(
        _read_texts(spark, data_dir), build_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out().alias("held_out"), "score", predicted)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents(spark, data_dir).select("doc_id", "text")


def _resolve_tokenizer_file(tokenizer_dir: str | None, filename: str) -> str:
    """Resolve ``filename`` in ``tokenizer_dir``, defaulting to the local path in ``TOKENIZER_DIR``."""
    return f"{tokenizer_dir or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


def _span_report(spans_df: DataFrame, rule_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_spans(filter_spans(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
