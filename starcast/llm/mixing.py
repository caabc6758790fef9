"""Sample a corpus to target token shares by source, language and topic, using only built-in Spark functions.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), scales the contingency table of token counts until
its margins meet all targets at once. A document's sampling probability is the product of one factor per dimension.
Weights, targets and factors all stay in Spark, so every value gets its own margin regardless of cardinality.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.once import with_pushdown_barrier
from starcast.llm.documents import extract_matches
from starcast.operators.joins import lookup_join
from starcast.sources.scratch import iterate_materialized, materialize

DIMENSIONS = ("source", "lang", "topic")
N_TOPICS = 8
TOPIC_WORD_BYTES = 7
TEMPERING_EXPONENT = 0.7
SAMPLE_FRACTION = 0.5
CELLS_PER_TASK = 1_000_000

# Weights by dimension value, as a mapping or a DataFrame with one ``weight`` per ``value``. The key None covers null and
# all unlisted values as a single group.
Weights = Mapping[str | None, float] | DataFrame
Targets = Mapping[str, Weights]


def lexical_topic(words: str, n_topics: int = N_TOPICS) -> Column:
    """Derive a topic for unlabelled text from a MinHash of its long words. Similar vocabularies tend to share a topic."""
    long_words = F.filter(words, lambda word: F.octet_length(word) >= TOPIC_WORD_BYTES)
    signature = F.array_min(F.transform(long_words, lambda word: F.xxhash64(word)))
    return F.concat(F.lit("topic"), F.pmod(signature, n_topics).cast("string"))


def with_sampling_attributes(
    documents: DataFrame, topic: str | None = None
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``n_tokens`` (word count), ``DIMENSIONS`` and ``draw_key``.

    ``topic`` is the name of a topic label column. If omitted, ``lexical_topic`` is used instead.
    """
    tokenized = documents.select(
        F.struct("*").alias("row"),
        with_pushdown_barrier({"words": extract_matches("text")}),
    )
    attributes = {
        "source": F.col("row.source").cast("string"),
        "lang": F.col("row.lang").cast("string"),
        "topic": (
            F.col("row")[topic].cast("string") if topic else lexical_topic("words")
        ),
        "n_tokens": F.size("words").cast("long"),
        "draw_key": F.xxhash64("row.doc_id", "row.text"),
    }
    return tokenized.select("row", with_pushdown_barrier(attributes))


def count_tokens_by_cell(attributes_df: DataFrame) -> DataFrame:
    """Sum ``n_tokens`` for each observed combination of ``DIMENSIONS`` and materialize the result for reuse."""
    cells = materialize(
        attributes_df.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("n_tokens"))
    )
    return cells.coalesce(_choose_task_count(cells))


def _choose_task_count(cells: DataFrame) -> int:
    return cells.count() // CELLS_PER_TASK + 1


def tempered_targets(cells: DataFrame, exponent: float = TEMPERING_EXPONENT) -> Targets:
    """Weight each value by its token count raised to ``exponent``, upweighting small sources, languages and topics."""
    weight = (F.sum("n_tokens") ** exponent).alias("weight")
    return {
        dimension: cells.groupBy(F.col(dimension).alias("value")).agg(weight)
        for dimension in DIMENSIONS
    }


def _null_safe_key(*columns: Column | str) -> Column:
    """Build a join key that treats nulls as equal."""
    return F.array(*columns)


def _sampling_probability() -> Column:
    """Return a cell's sampling probability, capped at 1 because sampling is without replacement."""
    return F.least("factor", F.lit(1.0))


def _expected_tokens() -> Column:
    return F.sum(_sampling_probability() * F.col("n_tokens"))


def _allocate_token_budget(margins: DataFrame, keep_share: float) -> Column:
    """Allocate the budget by ``weight``, capping each margin at ``available`` and redistributing the excess by weight."""
    available = F.col("available")
    weight = F.col("weight")
    tokens_per_weight = 0.0
    while True:
        has_capacity = available > tokens_per_weight * weight
        remaining_budget = keep_share * F.sum(available) - F.sum(
            F.when(~has_capacity, available).otherwise(0)
        )
        next_tokens_per_weight = margins.agg(
            F.try_divide(remaining_budget, F.sum(F.when(has_capacity, weight)))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            return F.least(available, tokens_per_weight * weight)
        tokens_per_weight = next_tokens_per_weight


def _with_margin_targets(
    cells: DataFrame, dimension: str, weights: Weights, keep_share: float, n_tasks: int
) -> DataFrame:
    """Add each cell's margin key for ``dimension`` and that margin's target token count."""
    if not isinstance(weights, DataFrame):
        rows = [(value, float(weight)) for value, weight in weights.items()]
        weights = cells.sparkSession.createDataFrame(
            rows, "value string, weight double"
        )
    margin_col = f"{dimension}_margin"
    listed_values = weights.select(F.col("value").alias(dimension), "value")
    keyed_cells = (
        lookup_join(cells, listed_values, dimension)
        .withColumn(margin_col, _null_safe_key("value"))
        .drop("value")
    )
    available_tokens = keyed_cells.groupBy(margin_col).agg(
        F.sum("n_tokens").alias("available")
    )
    margins = available_tokens.join(
        weights.select(_null_safe_key("value").alias(margin_col), "weight"),
        margin_col,
        "left",
    )
    margins = materialize(
        margins.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    ).coalesce(n_tasks)
    margin_targets = margins.select(
        margin_col,
        _allocate_token_budget(margins, keep_share).alias(f"{dimension}_goal"),
    )
    return materialize(lookup_join(keyed_cells, margin_targets, margin_col)).coalesce(
        n_tasks
    )


def _rescale_factors(cells: DataFrame, dimension: str) -> DataFrame:
    """Multiply each cell's ``factor`` by its margin's ratio of target to expected tokens."""
    margin_col = f"{dimension}_margin"
    ratio = F.coalesce(
        F.try_divide(F.max(f"{dimension}_goal"), _expected_tokens()), F.lit(0.0)
    )
    cells_with_ratio = lookup_join(
        cells, cells.groupBy(margin_col).agg(ratio.alias("ratio")), margin_col
    )
    return cells_with_ratio.withColumn("factor", F.col("factor") * F.col("ratio")).drop(
        "ratio"
    )


def _max_margin_deviation(cells: DataFrame, dimensions: Sequence[str]) -> float:
    margin_exprs = [
        f"named_struct('dimension', '{name}', 'margin', {name}_margin, 'goal', {name}_goal)"
        for name in dimensions
    ]
    unpivoted = cells.select(
        "factor", "n_tokens", F.inline(F.array(*map(F.expr, margin_exprs)))
    )
    margins = unpivoted.groupBy("dimension", "margin").agg(
        F.max("goal").alias("goal"), _expected_tokens().alias("expected")
    )
    deviation = F.greatest(F.sum("goal"), F.sum("expected")) - F.sum(
        F.least("goal", "expected")
    )
    relative_deviations = margins.groupBy("dimension").agg(
        (deviation / F.greatest(F.sum("goal"), F.lit(1.0))).alias("share")
    )
    return max((row.share for row in relative_deviations.collect()), default=0.0)


@dataclass(frozen=True)
class Mixture:
    """The result of raking. In ``cells``, ``factor`` is the product of each cell's margin factors.

    ``deviation`` is the largest total shortfall or excess across the margins of any one dimension, as a fraction of the
    budget. Many small margins that miss their targets therefore count as much as one large margin.
    """

    cells: DataFrame
    deviation: float

    def margins(self, dimension: str) -> DataFrame:
        """Return the ``expected`` sampled tokens for each ``value`` with a target, grouping all others under null."""
        return self.cells.groupBy(F.col(f"{dimension}_margin")[0].alias("value")).agg(
            _expected_tokens().alias("expected")
        )


def rake(
    cells: DataFrame,
    targets: Targets,
    keep_share: float = SAMPLE_FRACTION,
    tolerance: float = 1e-3,
    max_sweeps: int = 30,
) -> Mixture:
    """Fit factors so that the expected sample contains ``keep_share`` of all tokens, split according to ``targets``.

    Cells and margins stay in Spark; only per-dimension totals are collected. Values without a positive weight are
    excluded. If the targets are infeasible, fitting stops after ``max_sweeps`` with the error in ``Mixture.deviation``.
    """
    n_tasks = _choose_task_count(cells)
    dimensions = list(targets)
    for dimension, weights in targets.items():
        cells = _with_margin_targets(cells, dimension, weights, keep_share, n_tasks)

    dimension_cycle = cycle(dimensions)
    steps = iterate_materialized(
        cells.withColumn("factor", F.lit(1.0)),
        lambda df: _rescale_factors(df.coalesce(n_tasks), next(dimension_cycle)),
    )
    for sweep, raked in enumerate(
        islice(steps, len(dimensions), None, len(dimensions)), 1
    ):
        deviation = _max_margin_deviation(raked.coalesce(n_tasks), dimensions)
        if deviation <= tolerance or sweep >= max_sweeps:
            break
    return Mixture(raked, deviation)


def with_sample_selection(
    attributes_df: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add ``probability`` and ``selected``. Selection uses a hash of the document, so task retries are deterministic.

    ``mixture`` must have been fitted on the cells of these documents.
    """
    probabilities = mixture.cells.select(
        _null_safe_key(*DIMENSIONS).alias("cell"),
        _sampling_probability().alias("probability"),
    )
    joined = lookup_join(
        attributes_df.withColumn("cell", _null_safe_key(*DIMENSIONS)),
        probabilities,
        "cell",
    ).drop("cell")
    uniform = F.shiftrightunsigned(F.xxhash64("draw_key", F.lit(seed)), 11) / float(
        1 << 53
    )
    return joined.withColumn("selected", uniform < F.col("probability"))


def _fit_mixture(
    attributes_df: DataFrame, targets: Targets | None, keep_share: float
) -> Mixture:
    cells = count_tokens_by_cell(attributes_df)
    return rake(cells, targets or tempered_targets(cells), keep_share)


def build_mixing_plan(
    documents: DataFrame,
    targets: Targets | None = None,
    keep_share: float = SAMPLE_FRACTION,
    topic: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``DIMENSIONS``, ``n_tokens``, calibrated ``probability`` and ``selected`` flag.

    ``targets`` defaults to ``tempered_targets``. A null source, language or topic uses the target keyed by None. Null
    or empty text has no tokens and no lexical topic, and a margin without tokens is never sampled. Long texts are not
    truncated. Rows with the same ``doc_id`` and text get the same random draw; if ``doc_id`` is null, the draw depends
    on the text alone. Other columns are ignored, and empty input produces empty output.
    """
    attributes_df = materialize(
        with_sampling_attributes(documents, topic).select(
            "row.doc_id", *DIMENSIONS, "n_tokens", "draw_key"
        )
    )
    return with_sample_selection(
        attributes_df, _fit_mixture(attributes_df, targets, keep_share), seed
    ).drop("draw_key")


def sample_mixture(
    documents: DataFrame,
    targets: Targets | None = None,
    keep_share: float = SAMPLE_FRACTION,
    topic: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by ``build_mixing_plan``, with all their original columns.

    Texts are scanned twice, and shuffled only if the cell table is too large to broadcast.
    """
    attributes_df = with_sampling_attributes(documents, topic)
    return (
        with_sample_selection(
            attributes_df, _fit_mixture(attributes_df, targets, keep_share), seed
        )
        .filter("selected")
        .select("row.*")
    )
