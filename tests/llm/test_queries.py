"""Tests for every query and the corpus pipeline, using sample and empty tables."""

import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gatecast.llm import queries
from gatecast.llm.cli import QUERIES, build_parser
from gatecast.sources.scratch import materialize
from tests.llm import plain


def run_all_queries(spark, input_dir):
    """Return results by query name. Queries run concurrently, as each mostly waits on Spark."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        tables = pool.map(
            lambda query: query(spark, input_dir).toArrow(), QUERIES.values()
        )
        return dict(zip(QUERIES, tables))


def to_pandas_by_doc_id(table):
    return table.to_pandas().set_index("doc_id").sort_index()


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_all_queries(spark, data_dir)


@pytest.fixture(scope="module")
def corpus(data_dir):
    documents, labels = (
        pq.read_table(f"{data_dir}/{name}.parquet") for name in ("documents", "labels")
    )
    labelled_pdf = to_pandas_by_doc_id(documents).join(to_pandas_by_doc_id(labels))

    def normalize_text(text):
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    benchmark_items = pd.read_parquet(f"{data_dir}/benchmark.parquet").text.map(
        normalize_text
    )
    return labelled_pdf.assign(
        held_out=[
            zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labelled_pdf.index
        ],
        leaked=labelled_pdf.text.map(normalize_text).map(
            lambda text: any(item in text for item in benchmark_items)
        ),
    )


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "embeddings", "labels", "benchmark"):
        schema = pq.read_schema(Path(data_dir) / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_embedding_neighbours_recall(results, data_dir):
    embeddings = pd.read_parquet(f"{data_dir}/embeddings.parquet")
    vectors = dict(zip(embeddings.vec_id, embeddings.embedding))
    exact_pairs = {
        (q, v)
        for q in vectors
        if q % 100 == 0
        for _, v in plain.find_nearest_neighbours(vectors, q, 10)
    }
    actual = results["embedding_neighbours"].to_pandas()
    assert len(actual) == len(exact_pairs)
    assert len(exact_pairs & set(zip(actual.query_id, actual.vec_id))) >= 0.9 * len(
        exact_pairs
    )


def test_hilbert_shards(results, corpus):
    actual = to_pandas_by_doc_id(results["hilbert_shards"])
    assert actual["size"].equals(corpus.text.str.encode("utf-8").str.len() + 1)
    assert sorted(set(actual.shard)) == list(range(16))


def test_byte_bpe_digests(results, corpus):
    actual = to_pandas_by_doc_id(results["byte_bpe_digests"])
    token_ids = corpus.text.map(plain.byte_encoding().encode_ordinary)
    assert actual.n_tokens.equals(token_ids.map(len))
    assert actual.ids_sha256.equals(token_ids.map(plain.as_uint32).map(plain.sha256))
    assert actual.decoded_sha256.equals(corpus.text.map(plain.sha256))


@pytest.mark.parametrize(
    "name, rules",
    [("personal_data_spans", plain.PII_RULES), ("secret_spans", plain.SECRET_RULES)],
)
def test_pii_and_secret_spans(results, corpus, name, rules):
    actual = to_pandas_by_doc_id(results[name])
    expected_spans = corpus.text.map(lambda t: plain.rule_spans(t, rules))
    assert actual.spans.equals(expected_spans.map(plain.span_list))
    assert actual.base_sha256.equals(actual.spans.map(plain.sha256))
    assert all(
        actual[f"n_{kind}"].equals(actual.spans.str.count(kind)) for kind in rules
    )


def test_simhash_groups(results, corpus):
    actual = to_pandas_by_doc_id(results["simhash_groups"])
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in corpus.text.items()}
    assert list(actual.fingerprint) == [
        f"{value:016x}" for value in fingerprints.values()
    ]
    assert actual.component_id.to_dict() == plain.cluster_fingerprints(fingerprints)


def test_token_file_digests(results, corpus):
    actual = to_pandas_by_doc_id(results["token_file_digests"])
    token_ids = [[*ids, 2] for ids in plain.encode_texts(list(corpus.text))]
    assert list(actual.ids_crc32) == [
        zlib.crc32(plain.as_uint32(ids)) for ids in token_ids
    ]
    assert list(actual.n_tokens) == [len(ids) for ids in token_ids]
    assert actual.start.equals(actual.n_tokens.cumsum() - actual.n_tokens)


def test_language_identification(results, corpus):
    actual = to_pandas_by_doc_id(results["document_languages"])
    assert actual.held_out.equals(corpus.held_out)
    assert (actual.lang_pred == corpus.lang)[actual.held_out].mean() >= 0.97


def test_benchmark_contamination(results, corpus):
    assert to_pandas_by_doc_id(results["benchmark_leaks"]).contaminated.equals(
        corpus.leaked
    )


def test_toxicity_of_held_out_documents(spark, data_dir):
    input_dir = Path(data_dir).with_name("sf0.1")
    scores = to_pandas_by_doc_id(
        queries.toxicity_scores(spark, str(input_dir)).toArrow()
    )
    labels = to_pandas_by_doc_id(pq.read_table(input_dir / "labels.parquet"))
    positive_rates = (
        scores[scores.held_out]
        .join(labels, how="inner")
        .groupby("toxic")
        .predicted.mean()
    )
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.02


def test_empty_tables_return_empty_results_with_same_column_types(
    spark, results, empty_dir
):
    for name, table in run_all_queries(spark, empty_dir).items():
        assert (len(table), table.schema.types) == (0, results[name].schema.types)
    assert corpus_pipeline.run(spark, empty_dir).isEmpty()


def test_each_pipeline_stage_produces_expected_output(spark, data_dir, results, corpus):
    docs_df = queries.table(spark, data_dir, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        outputs.append(to_pandas_by_doc_id(docs_df.toArrow()))
    non_toxic, deduplicated, decontaminated, masked, encoded = outputs

    is_non_toxic = to_pandas_by_doc_id(results["toxicity_scores"]).predicted == 0
    assert non_toxic.equals(corpus[is_non_toxic][["text", "lang", "source", "n_chars"]])
    clusters = plain.cluster_fingerprints(
        {doc_id: plain.simhash(t) for doc_id, t in non_toxic.text.items()}
    )
    assert deduplicated.equals(non_toxic.loc[sorted(set(clusters.values()))])
    assert decontaminated.equals(deduplicated[~corpus.leaked[deduplicated.index]])
    assert len(corpus) > len(non_toxic) > len(deduplicated) > len(decontaminated)

    def has_secret(text):
        return bool(plain.rule_spans(text, plain.SECRET_RULES))

    assert (
        (masked != decontaminated)
        .any(axis=1)
        .equals(decontaminated.text.map(has_secret))
    )
    assert not masked.text.map(has_secret).any()
    assert encoded.ids.map(plain.byte_encoding().decode).equals(masked.text)


def test_pipeline_handles_edge_case_rows(spark, data_dir, odd):
    docs_df = odd
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == odd.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
    token_counts = {row.doc_id: row.n_tokens for row in docs_df.drop("ids").collect()}
    assert (
        token_counts.keys() == {1, 4, 5, 6, 7, None, -(2**63), 2**63 - 1}
        and token_counts[1] == 0
    )


def test_cli_writes_query_result(spark, data_dir, tmp_path):
    args = build_parser().parse_args(
        ["secret_spans", data_dir, str(tmp_path / "spans")]
    )
    args.run(spark, args)
    assert len(pq.read_table(tmp_path / "spans")) == 200
