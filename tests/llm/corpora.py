"""Small test corpora. All text is synthetic, and some of it deliberately covers edge cases."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Column names that the operators use internally, plus names that need quoting.
CONFLICTING_COLUMNS = (
    *"row document node key words lines count bucket draw before turn input0 _block".split(),
    "a.b",
    "c `d`",
)

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "vé", "or", "ßu", "ni")


def generate_text(seed: object, n_words: int = 80) -> str:
    """Generate a single line of synthetic sentences, deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return (
        " ".join(
            word + ("." if index % 9 == 8 else "") for index, word in enumerate(words)
        ).rstrip(".")
        + "."
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long text, ties, a duplicate row and a duplicate ID."""
    return [
        (900, None, "en", "web", None),
        (901, "", None, None, 0),
        (902, " \t\r\n\v\f", "en", "", 6),
        (903, "One", "en", "web", 3),
        (904, " Two  WORDS\n", "de", "Web", 12),
        (905, "İSTANBUL É É   \x00\x1f 日本語 😀\x85x", "xx", "ünï", -1),
        (
            906,
            "\n".join(
                generate_text(("long", line).__repr__(), 600) for line in range(100)
            ),
            "en",
            "web",
            2**62,
        ),
        (907, generate_text("repeated"), "en", "web", 400),
        (907, generate_text("repeated"), "en", "web", 400),
        (908, generate_text("first under an id"), "en", "books", 400),
        (908, generate_text("second under an id"), "en", "books", 400),
        (None, generate_text("without an id"), "fr", None, 400),
        (None, None, None, None, None),
    ]


def make_numbered_rows(texts: Iterable[str | None], source: str = "web") -> list[tuple]:
    """Build document rows with sequential IDs starting at 0."""
    return [
        (index, text, "en", source, len(text or "")) for index, text in enumerate(texts)
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that test for name collisions."""
    return add_conflicting_columns(frame(spark, rows, SCHEMA).coalesce(3))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, with its own name as a literal value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def id_order(doc_id: int | None) -> tuple:
    """Return a nulls-first sort key for a document ID."""
    return doc_id is not None, doc_id


def brute_force_components(
    nodes: Iterable, edges: Iterable[tuple]
) -> dict[object, frozenset]:
    """Map each node to its connected component by brute force."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return components
