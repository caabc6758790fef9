"""Document scoring with a Katz back-off n-gram model trained on the full corpus.

See Katz, "Estimation of Probabilities from Sparse Data for the Language Model Component of a Speech Recognizer"
(1987). The probability of a seen n-gram is its Good-Turing discounted count divided by its context's total. For an
unseen n-gram it is the lower-order probability times the context's back-off weight, which redistributes exactly the
mass freed by discounting. Unigrams back off to a single class for all out-of-vocabulary words.

A model is stored as a directory of hash-partitioned tables: ``vocabulary``, ``grams-N`` (``count``) and
``contexts-N`` (``total``, ``weight``). No n-gram is pruned, and no table is broadcast or collected.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.bundles import (
    BUNDLE_SCHEMA,
    cogroup_buckets,
    cogroup_and_reshuffle,
    deserialize_bundles,
)
from starcast.llm.shards import (
    Shards,
    gather_lookup_values,
    partial_sums,
    factorize_keys,
)
from starcast.llm.word_blocks import BLOCK_BYTES, WordBlocks, ngram_columns, grams_of
from starcast.operators.joins import estimate_task_count
from starcast.sources.filesystem import read_text, write_text
from starcast.sources.scratch import new_scratch_path, scratch_scope

ORDER = 2
MAX_DISCOUNTED_COUNT = 5
SHARD_ROWS = (500_000, 2_000_000)
SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def good_turing_discounts(count_histogram: Mapping[int, int]) -> list[float]:
    """Return a discount factor for each count from 0 to ``MAX_DISCOUNTED_COUNT``, then one for all higher counts.

    A count is left undiscounted if the counts of counts are too irregular to give a factor between 0 and 1.
    """
    n = [count_histogram.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)]
    factors = [1.0] * len(n)
    if (MAX_DISCOUNTED_COUNT + 1) * n[-1] < n[1]:
        cutoff_ratio = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[1]
        for count in range(1, MAX_DISCOUNTED_COUNT + 1):
            ratio = (count + 1) * n[count + 1] / (count * n[count]) if n[count] else 1.0
            factors[count] = (
                (ratio - cutoff_ratio) / (1 - cutoff_ratio)
                if cutoff_ratio < ratio < 1
                else 1.0
            )
    return factors


def _table_keys(order: int) -> dict[str, list[str]]:
    """Map each lookup table used by a model of this order to its key columns."""
    ngram_keys = {f"grams-{n}": ngram_columns(n) for n in range(1, order + 1)}
    return ngram_keys | {
        f"contexts-{n}": ngram_columns(n)[:-1] for n in range(2, order + 1)
    }


@dataclass(frozen=True)
class BackoffParams:
    """Model parameters sent to tasks: training token and type counts, the unigram mass ``freed`` by discounting, and
    per-order ``discounts``. If discounting frees no mass, the total is incremented to avoid zero probabilities.
    """

    n_tokens: int
    n_types: int
    freed: float
    discounts: list[list[float]]

    @property
    def order(self) -> int:
        return len(self.discounts)

    def discounted(self, counts: np.ndarray, order: int) -> np.ndarray:
        return counts * np.take(self.discounts[order - 1], counts, mode="clip")

    def probability(
        self, ngrams: pa.Table, lookups: Mapping[str, pa.Table | None], order: int
    ) -> np.ndarray:
        """Return the probability of each row's last word given the preceding ``order - 1`` words."""
        counts = gather_lookup_values(
            lookups[f"grams-{order}"],
            "count",
            factorize_keys(ngrams.select(ngram_columns(order))),
            0,
        )
        if order == 1:
            total = self.n_tokens + (self.freed == 0)
            unseen_prob = (self.freed or 1) / total
        else:
            contexts = lookups[f"contexts-{order}"]
            context_idx = factorize_keys(ngrams.select(ngram_columns(order)[:-1]))
            total = gather_lookup_values(contexts, "total", context_idx, 1)
            unseen_prob = gather_lookup_values(
                contexts, "weight", context_idx, 1.0
            ) * self.probability(ngrams, lookups, order - 1)
        return np.where(counts > 0, self.discounted(counts, order) / total, unseen_prob)

    def context_sums(
        self, n_shards: int, _: int, ngrams: pa.Table, *lookup_results: pa.Table | None
    ) -> pa.Table:
        """Sum the counts, freed mass and lower-order probabilities per context for one highest-order shard."""
        counts = ngrams["count"].to_numpy()
        context_columns = ngram_columns(self.order)[:-1]
        lower_order_lookups = dict(
            zip(_table_keys(self.order - 1), lookup_results, strict=True)
        )
        sums = {
            "total": counts,
            "freed": counts - self.discounted(counts, self.order),
            "lower": self.probability(ngrams, lower_order_lookups, self.order - 1),
        }
        return partial_sums(
            pa.table({name: ngrams[name] for name in context_columns} | sums),
            context_columns,
            n_shards,
        )

    def score_block(
        self, _: int, block: pa.Table, *lookup_results: pa.Table | None
    ) -> pa.Table:
        """Score the documents in an encoded block, returning ``SCORES_SCHEMA`` rows."""
        ngrams = grams_of(block, self.order)
        lookups = dict(zip(_table_keys(self.order), lookup_results, strict=True))
        counts = gather_lookup_values(
            lookups["grams-1"],
            "count",
            factorize_keys(ngrams.select(ngram_columns(1))),
            0,
        )
        ends = np.flatnonzero(block["is_end"].to_numpy())
        starts = np.concatenate([[0], ends[:-1] + 1])
        return pa.table(
            {
                "doc_id": block["doc_id"].take(ends),
                "held_out": ~block["learn"].take(ends).to_numpy(),
                "n_tokens": ends - starts + 1,
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(
                    np.log10((counts + 1) / (self.n_tokens + self.n_types + 1)), starts
                ),
                "score": np.add.reduceat(
                    np.log10(self.probability(ngrams, lookups, self.order)), starts
                ),
            }
        )


def _count_ngrams(_: int, block: pa.Table, order: int, n_shards: int) -> pa.Table:
    ngrams = grams_of(block, order).filter(block["learn"])
    return partial_sums(
        ngrams.append_column("count", [np.ones(ngrams.num_rows, np.int64)]),
        ngrams.column_names,
        n_shards,
    )


def _compute_backoff_weights(_: int, sums: pa.Table) -> pa.Table:
    freed = sums["freed"].to_numpy()
    total = sums["total"].to_numpy() + (freed == 0)
    weight = np.where(freed == 0, 1.0, freed) / total / (1 - sums["lower"].to_numpy())
    contexts = sums.drop_columns(["total", "freed", "lower"])
    return contexts.append_column("total", [total]).append_column("weight", [weight])


def _compute_count_histogram(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bundle in batch["bundle"]:
            counts = deserialize_bundles([bundle])["count"].to_numpy()
            yield pa.record_batch(
                list(np.unique(counts, return_counts=True)), ["count", "n"]
            )


def _add_order_discounts(backoff: BackoffParams, ngrams: Shards) -> BackoffParams:
    """Return ``backoff`` extended with the next order's discounts. For unigrams, also compute the corpus totals."""
    histogram_df = ngrams.rows.mapInArrow(
        _compute_count_histogram, "count long, n long"
    )
    by_count = histogram_df.groupBy(
        F.least("count", F.lit(MAX_DISCOUNTED_COUNT + 2)).alias("times")
    )
    bins = sorted(
        by_count.agg(
            F.sum("n").alias("n"), F.sum(F.col("count") * F.col("n")).alias("mass")
        ).collect()
    )
    factors = good_turing_discounts({row.times: row.n for row in bins})
    if backoff.order:
        return replace(backoff, discounts=[*backoff.discounts, factors])
    freed = sum(
        row.mass * (1 - factors[row.times])
        for row in bins
        if row.times <= MAX_DISCOUNTED_COUNT
    )
    return BackoffParams(
        sum(row.mass for row in bins), sum(row.n for row in bins), freed, [factors]
    )


@dataclass
class KatzModel:
    """A Katz back-off model: its persisted ``tables``, keyed by name, and its ``backoff`` parameters."""

    tables: dict[str, Shards]
    backoff: BackoffParams

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model that ``fit_and_score`` saved to the directory ``path``."""
        metadata = json.loads(read_text(spark, f"{path}/model.json"))
        read_parquet = spark.read.schema(BUNDLE_SCHEMA).parquet
        tables = {
            name: Shards(read_parquet(f"{path}/{name}"), size)
            for name, size in metadata["shards"].items()
        }
        return cls(tables, BackoffParams(**metadata["backoff"]))

    def score(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Score new documents as in ``fit_and_score``, marking all of them as held out."""
        path = new_scratch_path(documents.sparkSession, "tokens")
        with scratch_scope(documents.sparkSession):
            corpus = WordBlocks.split(documents, F.lit(False), block_bytes).encode(
                self.tables["vocabulary"], path
            )
        return self.score_blocks(corpus)

    def score_blocks(self, corpus: Shards) -> DataFrame:
        """Score a corpus that is already encoded with this model's vocabulary."""
        lookup_results = self._look_up(
            corpus, partial(grams_of, order=self.backoff.order), self.backoff.order
        )
        return cogroup_buckets(
            [corpus.rows, *lookup_results], self.backoff.score_block, SCORES_SCHEMA
        )

    def add_order(self, corpus: Shards, n_shards: int, path: str) -> None:
        """Count the next order's n-grams and compute their contexts' back-off weights from the lower orders."""
        order = self.backoff.order + 1
        counts = corpus.send(
            partial(_count_ngrams, order=order, n_shards=n_shards), n_shards
        )
        ngrams = Shards.add_up(
            counts, ngram_columns(order), n_shards, f"{path}/grams-{order}"
        )
        self.tables[f"grams-{order}"], self.backoff = ngrams, _add_order_discounts(
            self.backoff, ngrams
        )
        if order == 1:
            return
        name = f"contexts-{order}"
        n_context_shards = self.tables[f"grams-{order - 1}"].size
        with scratch_scope(corpus.rows.sparkSession):
            lookup_results = self._look_up(ngrams, lambda rows: rows, order - 1)
            sums = cogroup_and_reshuffle(
                [ngrams.rows, *lookup_results],
                partial(self.backoff.context_sums, n_context_shards),
                n_context_shards,
            )
            self.tables[name] = Shards.add_up(
                sums,
                ngram_columns(order)[:-1],
                n_context_shards,
                f"{path}/{name}",
                _compute_backoff_weights,
            )

    def _look_up(
        self, probe: Shards, extract_ngrams: Callable[[pa.Table], pa.Table], order: int
    ) -> list[DataFrame]:
        return [
            self.tables[name].look_up(
                probe, lambda rows, keys=keys: extract_ngrams(rows).select(keys)
            )
            for name, keys in _table_keys(order).items()
        ]


def _choose_shard_count(spark: SparkSession, most_rows: int) -> int:
    """Choose a shard count for up to ``most_rows`` rows. Unlike the task count, it is uncapped to bound shard size."""
    return max(
        estimate_task_count(spark, most_rows, SHARD_ROWS), most_rows // max(SHARD_ROWS)
    )


def fit_and_score(
    documents: DataFrame,
    learn: Column,
    order: int = ORDER,
    path: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the rows where ``learn`` is true, save it to the new directory ``path``, and score all rows.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and an end token is appended. Returns the model and,
    per row, ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the text's
    log10 probability) and ``base_score`` (a unigram baseline with add-one smoothing). Without a ``path``, the model
    is kept only for the lifetime of the application.

    Null or empty text consists of just the end token, and long texts are not truncated. Rows are counted and scored
    independently, regardless of ``doc_id`` or duplicates. With no training rows, every token is unknown and every
    score is zero. Other columns are ignored, and empty input produces empty output.
    """
    if order < 1:
        raise ValueError("A model has at least unigrams.")
    spark = documents.sparkSession
    path = path or new_scratch_path(spark, "katz")
    corpus_path = new_scratch_path(spark, "tokens")
    with scratch_scope(spark):
        blocks = WordBlocks.split(documents, learn, block_bytes)
        n_word_shards = _choose_shard_count(spark, blocks.n_words)
        n_ngram_shards = _choose_shard_count(spark, blocks.n_tokens)
        vocabulary = blocks.learn_vocabulary(n_word_shards, f"{path}/vocabulary")
        corpus = blocks.encode(vocabulary, corpus_path)

    model = KatzModel({"vocabulary": vocabulary}, BackoffParams(0, 0, 0.0, []))
    for n_shards in [n_word_shards] + [n_ngram_shards] * (order - 1):
        model.add_order(corpus, n_shards, path)
    shard_counts = {name: table.size for name, table in model.tables.items()}
    write_text(
        spark,
        f"{path}/model.json",
        json.dumps({"backoff": asdict(model.backoff), "shards": shard_counts}),
    )
    return model, model.score_blocks(corpus)
