import os
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starcast.llm import token_store
from starcast.llm.documents import ARROW_BATCH_BYTES_CONF, batches_of
from starcast.llm.token_store import TokenStore
from starcast.llm.tokenizing import TextEncoder
from starcast.llm.wavelet_matrix import WaveletMatrix
from tests.llm.corpus import DOCUMENTS, to_multiset

FRAGMENTS = [*"aZé9.,!#'^ \t\n\x0b\x1c\x85 ́Σ😀", "the", "'s", "'ll", "<|endoftext|>"]


def tokenizer_path(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.sampled_from([0, 1, 63, 64, 511, 512, 513, 1500]),
    st.sampled_from([1, 2, 7, 70_000]),
    st.integers(0, 99),
)
def test_wavelet_matrix_queries_match_uncompressed_sequence(length, n_values, seed):
    values = np.random.default_rng(seed).integers(n_values, size=length)
    original = WaveletMatrix.build(values)
    matrix = WaveletMatrix.from_bytes(
        length, original.planes.tobytes(), original.ranks.tobytes()
    )
    assert (
        list(matrix.decode()) == list(matrix.access(np.arange(length))) == list(values)
    )
    for value in {0, 1, 1 << 20, *values[-2:].tolist()}:
        assert list(matrix.select(value)) == list(np.flatnonzero(values == value))
        assert matrix.rank(value, length // 2) == (values[: length // 2] == value).sum()


@pytest.mark.parametrize(
    ("name", "word_wise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, word_wise):
    encoder = TextEncoder(Path(tokenizer_path(name)).read_text())
    reference = Tokenizer.from_file(tokenizer_path(name))
    assert encoder.word_wise == word_wise

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


def test_cached_encoder_only_encodes_unseen_words(spark, monkeypatch):
    tokenizer = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path()).read_text()}
    )
    token_store._get_cached_encoder(tokenizer).encode(pa.array(["one two"]))
    misses, encode = [], TextEncoder._encode_words
    monkeypatch.setattr(
        TextEncoder,
        "_encode_words",
        lambda self, words: misses.extend(words) or encode(self, words),
    )
    ids, _ = token_store._get_cached_encoder(tokenizer).encode(
        pa.array(["two three one"])
    )
    assert misses == [b"three"]
    assert (
        ids.tolist()
        == Tokenizer.from_file(tokenizer_path())
        .encode("two three one", add_special_tokens=False)
        .ids
    )


def test_encoding_large_batch_has_bounded_peak_memory(monkeypatch):
    monkeypatch.setattr(
        token_store.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    tokenizer = SimpleNamespace(
        value={"definition": Path(tokenizer_path()).read_text()}
    )
    batch = pa.record_batch(
        {"doc_id": np.arange(4000), "text": ["one two " * 250] * 4000}
    )
    tracemalloc.start()
    try:
        shards = token_store._encode_shards(iter([batch]), tokenizer, 1, 100_000)
        n_tokens = sum(shard["n_tokens"][0].as_py() for shard in shards)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_tokens == 4000 * 501 and peak_bytes < 3 * batch.nbytes


def test_arrow_batch_limit_is_scoped_to_context_manager(spark):
    original_limit = spark.conf.get(ARROW_BATCH_BYTES_CONF)
    texts = spark.range(0, 100, 1, 1).selectExpr("repeat('a', 1000 + id)")
    sizes_df = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )
    with batches_of(spark, 10_000):
        batch_sizes = [row.n for row in sizes_df.collect()]
    assert sum(batch_sizes) == 100 and max(batch_sizes) <= 10
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == original_limit


@pytest.fixture(scope="module")
def store(documents, tmp_path_factory):
    return TokenStore.write(
        documents,
        str(tmp_path_factory.mktemp("ids") / "store"),
        tokenizer_path(),
        1,
        5000,
    )


@pytest.fixture(scope="module")
def stored(store):
    return store.documents().sort("start").collect()


def test_documents_round_trip_in_doc_id_order(store, stored):
    reference = Tokenizer.from_file(tokenizer_path())
    expected = [
        (d.doc_id, (*reference.encode(d.text or "", add_special_tokens=False).ids, 1))
        for d in DOCUMENTS
    ]
    assert to_multiset((row.doc_id, tuple(row.ids)) for row in stored) == to_multiset(
        expected
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(d.doc_id for d in DOCUMENTS if d.doc_id is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([len(row.ids) for row in stored])[:-1],
    ]
    assert len(list(Path(store.path, "shards").glob("*.zstd.parquet"))) > 3


def test_token_queries_match_decoded_documents(store, stored):
    sequence = [token for row in stored for token in row.ids]
    token = sequence[1000]
    expected = [
        (row.start + i, row.doc_id, i)
        for row in stored
        for i, value in enumerate(row.ids)
        if value == token
    ]
    assert store.count(token) == len(expected)
    assert to_multiset(store.occurrences(token).collect()) == to_multiset(expected)
    assert [
        row.token_id for row in store.tokens(4000, 17_000).sort("position").collect()
    ] == sequence[4000:17_000]
    assert store.tokens(len(sequence), len(sequence) + 5).collect() == []


def test_duplicate_rows_are_distributed_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "TASK_BYTES", (400, 400))
    duplicates_df = spark.range(0, 400, 1, 4).selectExpr(
        "7 AS doc_id", "'word' AS text"
    )
    store = TokenStore.write(
        duplicates_df, str(tmp_path / "store"), tokenizer_path(), 1
    )
    assert sorted(row.start for row in store.documents().collect()) == list(
        range(0, 800, 2)
    )
    assert len(list(Path(store.path, "shards").glob("*.zstd.parquet"))) > 2


def test_empty_table(no_documents, tmp_path):
    store = TokenStore.write(no_documents, str(tmp_path / "store"), tokenizer_path(), 1)
    assert store.documents().collect() == []
    assert store.count(1) == 0
