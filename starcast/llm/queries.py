"""Predefined corpus reports. Each applies one operator to a whole table and returns one row per document or page.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality, toxic) and ``pages`` (page_id, url). Large outputs are returned as digests to compare runs.
"""

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import (
    decontamination,
    katz,
    language_id,
    mixing,
    pii,
    quality,
    simhash,
    substring_dedup,
    url_filter,
)
from starcast.llm.documents import read_documents, read_table
from starcast.llm.pii_patterns import STRUCTURED_PATTERNS
from starcast.llm.token_store import TokenStore
from starcast.llm.url_filter import ALLOW, BLOCK, UrlRule
from starcast.operators.joins import salted_lookup_join
from starcast.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
HELD_OUT_FOLD = 2
LANGUAGE_FOLDS, LANGUAGE_MODEL_FOLDS = 4, 7
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# Hostname keywords that indicate gambling, adult content, drugs, piracy or spam.
BLOCKED_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "warez",
    "spam",
    "ads",
)


def _is_held_out(n_folds: int) -> Column:
    """Flag rows in the held-out fold, assigned by the CRC32 of ``doc_id``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(HELD_OUT_FOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in 10-grams shared with the benchmark, and which items match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality filter on each document, using those labelled as high quality as the trusted set."""
    documents = read_documents(spark, data_dir)
    trusted = read_table(spark, data_dir, "labels").filter("quality = 1")
    return quality.evaluate_quality(
        documents, quality.LikelihoodRatio.fit(documents, trusted)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings, with a digest of the remaining text."""
    return substring_dedup.remove_repeated_substrings(
        read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with profiles trained on 3/4 of the corpus; the rest is flagged ``held_out``."""
    documents = read_documents(spark, data_dir)
    held_out = _is_held_out(LANGUAGE_FOLDS)
    languages = language_id.identify_languages(
        documents, language_id.fit_language_profiles(documents.filter(~held_out))
    )
    return languages.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _compute_checksums(documents: pa.RecordBatch) -> pa.RecordBatch:
    checksums = [
        zlib.crc32(ids.astype("<u4"))
        for ids in documents["ids"].to_numpy(zero_copy_only=False)
    ]
    with_counts = documents.drop_columns("ids").append_column(
        "n_tokens", documents["ids"].value_lengths().cast("int64")
    )
    return with_counts.append_column("ids_crc32", pa.array(checksums, pa.int64()))


def token_manifest(
    documents: DataFrame, store: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read it back to report each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    Without a ``store`` path, the files are kept only for the lifetime of the application. ``tokenizer_dir`` defaults to
    the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_store = TokenStore.write(
        documents,
        store or new_scratch_path(documents.sparkSession, "ids"),
        tokenizer_path,
        EOS_TOKEN_ID,
    )
    return token_store.map_documents(
        _compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the ``token_manifest`` of all documents."""
    return token_manifest(read_table(spark, data_dir, "documents"), store)


def language_model_scores(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under a back-off model fit on 6/7 of the corpus; the rest is ``held_out``."""
    model, scores = katz.fit_and_score(
        read_documents(spark, data_dir), ~_is_held_out(LANGUAGE_MODEL_FOLDS), path=store
    )
    train_tokens = F.lit(model.backoff.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mixing plan for a sample of half the tokens that upweights small sources, languages and topics."""
    return mixing.build_mixing_plan(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to fetch each page using ``URL_RULES``, falling back to rules mined from labelled pages.

    A page is joined to its labels on the ``doc_id`` at the end of its URL path. It is a blocked example if that document
    is labelled as toxic or low quality, or if its host contains one of the ``BLOCKED_HOST_WORDS``.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(
        url_filter.url_part("url", "path"), r"/([0-9]+)(/|\.html)?$", 1
    ).try_cast("long")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS is_bad"
    )
    labelled = salted_lookup_join(
        pages.select("page_id", "url", doc_id.alias("doc_id")),
        labels,
        "doc_id",
        ["page_id"],
    )
    examples = labelled.withColumn(
        "blocked", F.col("is_bad") | url_filter.host_has_word("url", BLOCKED_HOST_WORDS)
    )
    return url_filter.classify_urls(pages, URL_RULES, url_filter.mine_rules(examples))


def _format_spans(spans: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's structured PII counts by kind, and all its spans from a tagger trained on weak labels."""
    documents = read_documents(spark, data_dir)
    detections = pii.detect_pii(
        documents, pii.train_tagger(pii.add_weak_labels(documents))
    )
    kinds = F.col("formal_spans.kind")
    return detections.select(
        "doc_id",
        *[
            (F.size(kinds) - F.size(F.array_remove(kinds, kind)))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in STRUCTURED_PATTERNS
        ],
        F.sha2(_format_spans("formal_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )
