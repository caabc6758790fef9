"""Tests for the built-in report queries and the corpus pipeline, using the sample tables."""

import hashlib
import zlib
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starcast.llm import queries
from starcast.llm.pii_patterns import STRUCTURED_PATTERNS, formal_spans, find_weak_spans
from starcast.llm.token_store import TokenStore
from tests.llm.corpus import (
    Document,
    generate_text,
    runs,
    table,
    with_conflicting_columns,
)
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_substring_dedup import removed_positions
from tests.llm.test_token_store import tokenizer_path
from tests.support import records


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def beside_documents(spark, tiny_dir):
    """Return a function that runs a query and pairs each result row with its source document."""
    documents = sorted(records(tiny_dir, "documents"), key=lambda row: row["doc_id"])

    def run_query(query):
        rows = query(spark, tiny_dir).sort("doc_id").collect()
        assert [row.doc_id for row in rows] == [
            document["doc_id"] for document in documents
        ]
        return list(zip(rows, documents, strict=True))

    return run_query


def test_contamination_digests(beside_documents, tiny_dir):
    rows = [row for row, _ in beside_documents(queries.benchmark_contamination)]
    single_item_digests = {
        sha256(str(item["item_id"]).encode()) for item in records(tiny_dir, "benchmark")
    }
    assert {row.items_sha256 for row in rows if not row.contaminated} == {sha256(b"")}
    assert (
        set()
        < {row.items_sha256 for row in rows if row.n_items == 1}
        <= single_item_digests
    )


def test_quality_verdicts_match_labels(beside_documents, tiny_dir):
    labels = {row["doc_id"]: row["quality"] for row in records(tiny_dir, "labels")}
    rows_passing_rules = [
        row
        for row, _ in beside_documents(queries.quality_verdicts)
        if not row.base_failed
    ]
    assert all(
        row.kept == labels[row.doc_id]
        for row in rows_passing_rules
        if row.doc_id in labels
    )
    assert (
        fmean(row.kept for row in rows_passing_rules if row.doc_id not in labels) > 0.85
    )


def test_fingerprints_are_sixteen_hex_digits(beside_documents):
    assert all(
        row.fingerprint == f"{reference_simhash(d['text']):016x}"
        for row, d in beside_documents(queries.simhash_groups)
    )


def test_repeated_substring_digests(beside_documents):
    rows, documents = zip(*beside_documents(queries.repeated_substrings), strict=True)
    texts = [document["text"].encode() for document in documents]
    for row, text, removed in zip(
        rows, texts, removed_positions(texts, 200), strict=True
    ):
        deduped_text = bytes(byte for i, byte in enumerate(text) if i not in removed)
        assert row[1:] == (
            len(text),
            len(removed),
            len(runs(removed)),
            sha256(deduped_text),
        )


def test_language_id_accuracy_on_held_out_documents(beside_documents):
    pairs = beside_documents(queries.document_languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row, _ in pairs
    )
    assert fmean(row.lang_pred == d["lang"] for row, d in pairs if row.held_out) > 0.97


def test_token_checksums(beside_documents):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    offset = 0
    for row, document in beside_documents(queries.stored_token_ids):
        token_ids = [
            *tokenizer.encode(document["text"], add_special_tokens=False).ids,
            1,
        ]
        assert row[1:] == (
            offset,
            len(token_ids),
            zlib.crc32(b"".join(token.to_bytes(4, "little") for token in token_ids)),
        )
        offset += len(token_ids)


def test_backoff_model_outperforms_unigram_baseline_on_held_out_documents(
    beside_documents,
):
    rows = [row for row, _ in beside_documents(queries.language_model_scores)]
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_url_verdicts_cover_every_page(spark, tiny_dir):
    rows = queries.url_verdicts(spark, tiny_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        page["page_id"] for page in records(tiny_dir, "pages")
    )
    assert {row.verdict for row in rows} == {"allow", "block"}


def test_mined_url_rules_generalize_to_unlabelled_pages(spark, tmp_path):
    hosts = (
        ["lucky-casino"] * 20
        + ["junk"] * 20
        + ["news"] * 20
        + ["lucky", "junk", "news"]
    )
    pages = [
        (page_id, f"https://{host}.example.org/{page_id}.html")
        for page_id, host in enumerate(hosts)
    ]
    labels = [(page_id, int(hosts[page_id] == "news"), 0) for page_id in range(20, 60)]
    pq.write_table(
        table(spark, pages, "page_id long, url string").toArrow(),
        tmp_path / "pages.parquet",
    )
    pq.write_table(
        table(spark, labels, "doc_id long, quality int, toxic int").toArrow(),
        tmp_path / "labels.parquet",
    )
    unlabelled_rows = queries.url_verdicts(spark, str(tmp_path)).sort("page_id").tail(3)
    assert [row.verdict for row in unlabelled_rows] == ["block", "block", "allow"]


def test_pii_digests(beside_documents):
    for row, document in beside_documents(queries.personal_data):
        spans = formal_spans(document["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span.kind == kind for span in spans) for kind in STRUCTURED_PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(serialized_spans).encode())
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(find_weak_spans(document["text"]))


def write_corpus(spark, data_dir, documents):
    pq.write_table(
        with_conflicting_columns(table(spark, documents)).toArrow(),
        data_dir / "documents.parquet",
    )
    benchmark_df = table(
        spark, [(1, generate_text("item", 30))], "item_id long, text string"
    )
    pq.write_table(benchmark_df.toArrow(), data_dir / "benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_each_stage(spark, tmp_path, monkeypatch):
    clean_docs = [
        Document(i, generate_text(i, 80), source="books" if i % 4 == 0 else None)
        for i in range(200)
    ]
    docs_to_drop = [
        Document(300, None, None),
        Document(301, "ελληνικό κείμενο", None),
        Document(302, clean_docs[5].text.upper()),
        Document(303, f"{generate_text('own', 80)} {generate_text('item', 30)}"),
    ]
    stage_input_ids = []

    def spy_on(stage):
        def wrapper(spark, docs, *args):
            stage_input_ids.append(sorted(row.doc_id for row in docs.collect()))
            return stage(spark, docs, *args)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    data_dir = write_corpus(spark, tmp_path, clean_docs + docs_to_drop)
    store_path = str(tmp_path / "ids")
    manifest = corpus_pipeline.run(spark, data_dir, store_path).sort("start").collect()

    assert [ids[200:] for ids in stage_input_ids[:4]] == [
        [300, 301, 302, 303],
        [302, 303],
        [303],
        [],
    ]
    assert stage_input_ids[3] == list(range(200)) and 70 < len(stage_input_ids[4]) < 130
    assert [row.doc_id for row in manifest] == stage_input_ids[4]
    assert TokenStore(spark, store_path).count(queries.EOS_TOKEN_ID) == len(manifest)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
