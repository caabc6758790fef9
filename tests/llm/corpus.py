"""A small synthetic text corpus that covers a wide range of edge cases."""

import random
from collections import Counter
from typing import NamedTuple

from pyspark.sql import functions as F

from starcast.sources.tables import create_small_df

SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "en": ["th", "e", "ing", "an", "wh", "ou", "ly"],
    "de": ["sch", "ung", "ei", "ü", "keit", "ver", "z"],
    "ru": ["ов", "ни", "ст", "я", "про", "ль", "ж"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_id text_hash words tokens spans fingerprint component_id verdict topic n_tokens probability selected "
    "score kept start data learn bucket trusted tags host path _salt"
).split()


class Document(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [12, 1, 1])[0] for word in words
    ).strip()


def _build_documents():
    languages = ["en", "en", "en", "de", "ru"]
    base_docs = [
        Document(
            i,
            generate_text(i, 40 + 7 * i, languages[i % 5]),
            languages[i % 5],
            f"s{i % 3}",
        )
        for i in range(40)
    ]
    passage = generate_text("passage", 70)
    edge_case_texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "12 34 ... !!",
        "One",
        "Two WORDS",
        "ÉCOLE école é ß 😀 \x00 \x1c 中文 İ",
        "spam " * 300,
        "a" * 1000,
        "same line\nsame line\n\n \nother\r\nsame line\n" + "#$ | <b> " * 9,
        generate_text("long", 30_000),
        base_docs[30].text,
        base_docs[35].text + " extra",
        f"{generate_text('a', 30)} {passage} {generate_text('b', 30)}",
        f"{passage.upper()}\n{passage}",
    ]
    return [
        *base_docs,
        *[Document(100 + i, text) for i, text in enumerate(edge_case_texts)],
        base_docs[7],
        Document(8, generate_text("reused id", 60)),
        Document(None, generate_text("no id", 50)),
        Document(None, None, None, None),
        Document(-5, generate_text("no labels", 50), None, None),
        Document(2**62, generate_text("large id", 50)),
    ]


DOCUMENTS = _build_documents()


def table(spark, rows, schema=SCHEMA):
    return (
        create_small_df(spark, rows, schema)
        if rows
        else spark.createDataFrame([], schema)
    )


def with_conflicting_columns(df):
    return df.select(
        "*", *[F.lit("extra").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"]]
    )


def to_multiset(rows):
    """Convert rows to a multiset for order-independent comparison that preserves duplicates."""
    return Counter(tuple(row) for row in rows)


def runs(positions):
    """Return the maximal runs of consecutive positions as half-open ``(start, end)`` intervals."""
    position_set = set(positions)
    starts, ends = (
        sorted(p for p in position_set if p + step not in position_set)
        for step in (-1, 1)
    )
    return tuple((start, end + 1) for start, end in zip(starts, ends, strict=True))
