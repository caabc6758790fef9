"""Allow or block pages by URL, using explicit rules first and then association rules mined from labelled URLs.

Mining follows Liu, Hsu and Ma, "Integrating Classification and Association Rule Mining" (1998). FP-growth generates
candidate itemsets of URL tokens, and each URL is classified by the highest-confidence rule it matches.
"""

import string
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.documents import extract_matches
from starcast.operators.joins import lookup_join, salted_lookup_join
from starcast.operators.ordering import top_k_per_group
from starcast.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
URL_PARTS = ("host", "path", "query")
URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
MIN_COUNT = 10
MIN_CONFIDENCE = 0.8
MAX_BASKET_TOKENS = 12
BASKET_VOCABULARY_SIZE = 20_000


class UrlRule(NamedTuple):
    """An allow or block rule that matches a host, including its subdomains, and the path prefix ``path``."""

    verdict: str
    host: str
    path: str


def url_part(url: Column | str, part: str) -> Column:
    """Extract one of ``URL_PARTS``, lower-casing A-Z in the host. Empty if the URL is null or has no ``://``."""
    text = F.coalesce(
        F.regexp_extract(url, URL_PATTERN, URL_PARTS.index(part) + 1), F.lit("")
    )
    return (
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
        if part == "host"
        else text
    )


def url_tokens(url: Column | str) -> Column:
    """Return the distinct lower-cased alphanumeric tokens, each prefixed with its URL part, e.g. ``host:casino``."""

    def tokenize_part(part: str) -> Column:
        tokens = extract_matches(F.lower(url_part(url, part)), r"[\p{L}\p{N}]+")
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{part}:"), token))

    return F.array_distinct(F.concat(*map(tokenize_part, URL_PARTS)))


def host_has_word(url: Column | str, words: Sequence[str]) -> Column:
    """Check whether any of the lower-case ``words`` is a host token. Serves as a weak label for unlabelled URLs."""
    return F.arrays_overlap(url_tokens(url), F.lit([f"host:{word}" for word in words]))


def _with_known_tokens(urls: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``known``, the sorted in-vocabulary tokens of ``url``, to distinct rows. Rows with none are dropped.

    Many URLs share the same token set, so rules only need to be matched once per set.
    """
    url_token_rows = salted_lookup_join(
        urls.withColumn("token", F.explode(url_tokens("url"))),
        vocabulary,
        "token",
        ["url"],
        "semi",
    )
    return materialize(
        url_token_rows.groupBy(*urls.columns).agg(
            F.sort_array(F.collect_list("token")).alias("known")
        )
    )


def _match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are a subset of its ``known`` tokens.

    Each rule is indexed only by its rarest ``token``, which keeps the posting lists of common tokens short.
    """
    probes = token_sets.withColumn("token", F.explode("known"))
    candidates = salted_lookup_join(probes, rules, "token", ["known"], "inner")
    return candidates.filter(F.size(F.array_except("tokens", "known")) == 0)


def _find_frequent_tokens(examples: DataFrame, min_count: int) -> DataFrame:
    """Return tokens in ``n >= min_count`` examples. ``surprise`` scores deviation from the overall block rate."""
    block_rate = examples.agg(F.avg(F.col("blocked").cast("int"))).first()[0] or 0.0
    deviation_score = F.abs(F.count_if("blocked") - F.count("*") * block_rate) / F.sqrt(
        F.count("*")
    )
    by_token = examples.withColumn("token", F.explode(url_tokens("url"))).groupBy(
        "token"
    )
    return materialize(
        by_token.agg(F.count("*").alias("n"), deviation_score.alias("surprise")).filter(
            F.col("n") >= min_count
        )
    )


def _mine_candidate_itemsets(
    examples: DataFrame, frequent_tokens: DataFrame, min_count: int, basket_tokens: int
) -> DataFrame:
    """Run FP-growth on each URL's most discriminative tokens and return the itemsets that are frequent with a label."""
    top_tokens = F.slice(
        F.sort_array(F.collect_list(F.struct("surprise", "token")), asc=False),
        1,
        basket_tokens,
    )
    basket = F.array_append(
        top_tokens["token"], F.when(F.col("blocked"), BLOCK).otherwise(ALLOW)
    )
    url_token_rows = examples.select(
        "url", "blocked", F.explode("known").alias("token")
    )
    baskets = salted_lookup_join(
        url_token_rows, frequent_tokens, "token", ["url"], "inner"
    ).groupBy("url", "blocked")
    baskets = materialize(baskets.agg(basket.alias("items")).select("items"))
    # FP-growth rounds its count threshold up, so subtract 0.5 to guard against floating-point error.
    min_support = min(1.0, (min_count - 0.5) / max(1, baskets.count()))
    fp_growth = FPGrowth(
        minSupport=min_support,
        numPartitions=examples.sparkSession.sparkContext.defaultParallelism,
    )
    itemsets = fp_growth.fit(baskets).freqItemsets

    tokens = F.sort_array(F.array_except("items", F.lit([ALLOW, BLOCK])))
    return (
        itemsets.filter(F.size(tokens) < F.size("items"))
        .select(tokens.alias("tokens"))
        .distinct()
    )


def _evaluate_candidates(
    itemsets: DataFrame,
    token_sets: DataFrame,
    frequent_tokens: DataFrame,
    min_count: int,
) -> DataFrame:
    """Score ``itemsets`` on all examples and return rules with enough ``support``. ``n_fitting`` counts matches."""
    items = itemsets.withColumn("token", F.explode("tokens"))
    by_itemset = lookup_join(items, frequent_tokens, "token", "inner").groupBy("tokens")
    indexed = materialize(
        by_itemset.agg(F.min(F.struct("n", "token"))["token"].alias("token"))
    )
    n_matched = F.sum("count")
    n_blocked = F.sum(F.col("count") * F.col("blocked").cast("int"))
    n_correct = F.greatest(n_blocked, n_matched - n_blocked)
    matches = _match_rules(token_sets, indexed)
    rules = matches.groupBy("tokens", "token").agg(
        F.when(2 * n_blocked > n_matched, BLOCK).otherwise(ALLOW).alias("verdict"),
        n_correct.alias("support"),
        (n_correct / n_matched).alias("confidence"),
        n_matched.alias("n_fitting"),
    )
    return rules.filter(F.col("support") >= min_count)


def _join_parent_rules(rules: DataFrame, parent_rules: DataFrame) -> DataFrame:
    """Join each rule to the ``parent_rules`` that omit exactly one of its tokens, added as the struct ``shorter``."""
    parent_tokens = F.explode(
        F.transform("tokens", lambda token: F.array_except("tokens", F.array(token)))
    )
    parents = parent_rules.select(
        F.col("tokens").alias("fewer"), F.struct("*").alias("shorter")
    )
    return lookup_join(
        rules.withColumn("fewer", parent_tokens), parents, "fewer", "inner"
    )


def _find_uncovered_token_sets(
    token_sets: DataFrame, common_tokens: DataFrame, basket_tokens: int
) -> DataFrame:
    """Return the ``known`` sets that baskets truncate: too long, or containing a token outside ``common_tokens``."""
    token_rows = lookup_join(
        token_sets.select("known", F.explode("known").alias("token")),
        common_tokens,
        "token",
    )
    is_uncovered = F.isnull("n") | (F.size("known") > basket_tokens)
    return materialize(token_rows.filter(is_uncovered).select("known").distinct())


def _generate_rules_by_length(
    uncovered_sets: DataFrame,
    token_sets: DataFrame,
    frequent_tokens: DataFrame,
    min_count: int,
) -> Iterator[DataFrame]:
    """Yield candidate rules level by level, including every one that matches a token set in ``uncovered_sets``.

    Itemsets are extended one token at a time. An itemset is not extended if its confidence is 1 or one of its tokens
    excludes no examples, because no superset can then have higher confidence than all of its parent rules.
    """
    if uncovered_sets.isEmpty():
        return
    level = materialize(
        _evaluate_candidates(
            frequent_tokens.select(F.array("token").alias("tokens")),
            token_sets,
            frequent_tokens,
            min_count,
        )
    )
    while not level.isEmpty():
        yield level
        extendable = level.filter("confidence < 1")
        next_token = F.explode(
            F.filter("known", lambda token: token > F.element_at("tokens", -1))
        )
        extended = _match_rules(uncovered_sets, extendable).withColumn(
            "added", next_token
        )
        extended = extended.select(
            F.array_append("tokens", F.col("added")).alias("tokens")
        ).distinct()
        with_parents = _join_parent_rules(
            _evaluate_candidates(extended, token_sets, frequent_tokens, min_count),
            extendable,
        )
        more_specific = (
            with_parents.filter("n_fitting < shorter.n_fitting")
            .groupBy(*level.columns)
            .count()
        )
        level = materialize(
            more_specific.filter(F.col("count") == F.size("tokens")).drop("count")
        )


def mine_rules(
    labelled: DataFrame,
    min_count: int = MIN_COUNT,
    min_confidence: float = MIN_CONFIDENCE,
    basket_tokens: int = MAX_BASKET_TOKENS,
    basket_vocabulary: int = BASKET_VOCABULARY_SIZE,
) -> DataFrame:
    """Mine association rules from examples with ``url`` and ``blocked`` columns.

    Returns ``tokens``, the index ``token``, ``verdict``, ``support`` and ``confidence``. A rule must correctly classify
    at least ``min_count`` examples, regardless of dataset size, and at least ``min_confidence`` of those it matches.
    It must also have higher confidence than each parent rule (the same rule with one token removed).

    FP-growth is exponential in basket length and holds its vocabulary in memory. Each basket is therefore limited to
    the URL's ``basket_tokens`` most discriminative tokens among the ``basket_vocabulary`` most frequent ones, and URLs
    with additional frequent tokens are searched separately. These settings do not affect which rules are found, and
    rules are evaluated on all tokens of all examples. Rows with nulls are dropped, duplicates count once, and empty
    input produces no rules.
    """
    examples = materialize(labelled.select("url", "blocked").dropna().distinct())
    frequent_tokens = _find_frequent_tokens(examples, min_count)
    examples = _with_known_tokens(examples, frequent_tokens)
    token_sets = examples.groupBy("known", "blocked").count()
    common_tokens = materialize(
        frequent_tokens.orderBy(F.desc("n"), "token").limit(basket_vocabulary)
    )
    fp_growth_rules = _evaluate_candidates(
        _mine_candidate_itemsets(examples, common_tokens, min_count, basket_tokens),
        token_sets,
        frequent_tokens,
        min_count,
    )
    uncovered_sets = _find_uncovered_token_sets(
        token_sets, common_tokens, basket_tokens
    )
    candidates = reduce(
        DataFrame.union,
        _generate_rules_by_length(
            uncovered_sets, token_sets, frequent_tokens, min_count
        ),
        fp_growth_rules,
    )

    rules = materialize(
        candidates.filter(F.col("confidence") >= min_confidence)
        .drop("n_fitting")
        .distinct()
    )
    redundant_rules = _join_parent_rules(rules, rules).filter(
        "verdict = shorter.verdict AND confidence <= shorter.confidence"
    )
    return materialize(rules.join(redundant_rules, "tokens", "left_anti"))


def _match_listed_rule(rules: Sequence[UrlRule]) -> Column:
    """Return ``rule`` and ``verdict`` for the longest rule matching ``host`` and ``path``. Block rules win ties."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    cases = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<rule string, verdict string>"))


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[UrlRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify each page as allowed or blocked based only on its URL.

    Returns ``page_id``, ``host``, ``path``, the listed ``rule``, ``verdict``, ``mined_rule`` and its ``confidence``.

    Listed rules take precedence over mined rules, and the default is to allow. Confidence ties between mined rules
    are broken by higher support, then fewer tokens, then token order. A null or malformed URL has empty parts and
    matches no rule. Long URLs are not truncated, and duplicate rows are preserved. Other columns are ignored, and
    empty input produces empty output.
    """
    urls = pages.select("page_id", "url")
    precedence = [F.desc("confidence"), F.desc("support"), F.size("tokens"), "tokens"]
    tokenized_urls = _with_known_tokens(
        urls.select("url").distinct(),
        mined_rules.select(F.explode("tokens").alias("token")).distinct(),
    )
    best_rules = top_k_per_group(
        _match_rules(tokenized_urls.select("known").distinct(), mined_rules),
        ["known"],
        precedence,
        1,
    )
    best_rules = salted_lookup_join(
        tokenized_urls, materialize(best_rules), "known", ["url"], "inner"
    )
    parts = {part: url_part("url", part) for part in ("host", "path")}
    pages_with_rules = salted_lookup_join(
        urls, best_rules, "url", ["page_id"]
    ).withColumns(parts)
    return pages_with_rules.withColumn(
        "listed", _match_listed_rule(listed_rules)
    ).select(
        "page_id",
        *parts,
        "listed.rule",
        F.coalesce("listed.verdict", "verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join("tokens", " ").alias("mined_rule"),
        "confidence",
    )
