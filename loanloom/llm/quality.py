"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much text.

All rules are row-level Spark SQL expressions, so no shuffle or Python UDF is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import with_columns_evaluated_once, literal
from loanloom.llm.documents import (
    NON_WHITESPACE_PATTERN,
    TEXT,
    restore_column_names,
    alias_columns_by_position,
    split_on_whitespace,
)

# Common link and button labels.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
# Common phrases in legal and technical notices.
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
LINE_RULES = ("navigation", "boilerplate", "punctuation")

_HAS_WORD = f"line rlike {literal(NON_WHITESPACE_PATTERN)}"
_SYMBOL = literal(r"[#*$%&|<>]")
_SENTENCE_END = literal(r"""[.!?…]["')\]»”’]*(?:\s|$)|[。！？।؟۔]""")
_REPEATED_PUNCTUATION = literal(r"[!?#*$%&][!?#*$%&]+")
_MENU_SEPARATOR = literal(r" [|>»›•·] ")
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the quality rules.

    A line is flagged by the first rule that matches:

    * *navigation*: it is only a navigation phrase, or has multiple menu separators, at least one per ``crowded_chars``;
    * *boilerplate*: it has at most ``max_notice_chars`` characters and contains a boilerplate phrase;
    * *punctuation*: it has no sentence terminator, or multiple punctuation runs, at least one per ``crowded_chars``.

    A document fails the *base* rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    its words are in repeated trigrams. It is also rejected if flagged lines account for more than
    ``max_lost_percent`` of its characters, excluding newlines.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40
    crowded_chars: int = 30
    max_notice_chars: int = 200
    navigation_phrases: Sequence[str] = NAVIGATION_PHRASES
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add document-level quality metrics, cleaned text and pass/fail flags to ``docs``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``. The line rules
    produce ``n_<rule>_lines``, ``lost_chars`` and ``clean_text``. The flags are ``base_failed`` and ``kept``.

    Null text is treated as empty: all its metrics are 0 and it fails the minimum word count. Blank lines never fail.
    Rows are evaluated independently, so ids, ties and duplicates have no effect. Other columns pass through unless
    their names collide with an output column.
    """
    df = docs.select(*alias_columns_by_position(docs), F.expr(f"{TEXT} as text"))
    df = with_columns_evaluated_once(
        df,
        pieces=split_on_whitespace("text"),
        lines="split(text, '\\n')",
        chars="length(text)",
    )
    df = with_columns_evaluated_once(
        df,
        words="array_remove(pieces, '')",
        spaces="size(pieces) - 1",
        faults=f"transform(lines, line -> {_line_violation_sql(rules)})",
        filled=f"filter(lines, line -> {_HAS_WORD})",
    )
    metrics = {
        "n_words": "size(words)",
        "word_chars": "chars - spaces",
        "n_symbols": f"regexp_count(text, {_SYMBOL})",
        "n_dup_lines": "size(filled) - size(array_distinct(filled))",
        "n_repeat_words": _repeated_word_count_sql(),
        **{
            f"n_{rule}_lines": f"size(filter(faults, fault -> fault = '{rule}'))"
            for rule in LINE_RULES
        },
        "lost_chars": "length(array_join(filter(lines, (line, i) -> faults[i] is not null), ''))",
    }
    df = with_columns_evaluated_once(
        df,
        **{name: f"bigint({sql})" for name, sql in metrics.items()},
        line_chars="bigint(chars - size(lines) + 1)",
    )
    base_failed = f"(n_words < {rules.min_words} or 100 * n_repeat_words > {rules.max_repeat_percent} * n_words)"
    assessed = df.selectExpr(
        "*",
        "array_join(filter(lines, (line, i) -> faults[i] is null), '\\n') as clean_text",
        f"{base_failed} as base_failed",
        f"not {base_failed} and 100 * lost_chars <= {rules.max_lost_percent} * line_chars as kept",
    )
    return restore_column_names(
        assessed, docs.columns, [*metrics, "clean_text", "base_failed", "kept"]
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with failing lines removed from ``text`` and no other change."""
    assessed = assess_quality(
        docs.select(*alias_columns_by_position(docs), "text"), rules
    )
    return restore_column_names(
        assessed.filter("kept").withColumn("text", F.col("clean_text")),
        docs.columns,
        ["text"],
    )


def _line_violation_sql(rules: QualityRules) -> str:
    """Build SQL for the name of the first rule that ``line`` violates, or null if it passes."""

    def has_dense_matches(pattern: str) -> str:
        return f"regexp_count(line, {pattern}) >= greatest(2, length(line) / {rules.crowded_chars})"

    def matches_phrase(template: str, phrases: Sequence[str]) -> str:
        alternation = "|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)"
        return f"(length(line) <= {rules.max_notice_chars} and line rlike {literal(template.format(alternation))})"

    is_link = matches_phrase(r"(?iu)^\P{{L}}*(?:{})\P{{L}}*$", rules.navigation_phrases)
    return f"""case
        when not {_HAS_WORD} then null
        when {is_link} or {has_dense_matches(_MENU_SEPARATOR)} then 'navigation'
        when {matches_phrase("(?iu){}", rules.boilerplate_phrases)} then 'boilerplate'
        when not line rlike {_SENTENCE_END} or {has_dense_matches(_REPEATED_PUNCTUATION)} then 'punctuation'
    end"""


def _repeated_word_count_sql() -> str:
    """Build SQL that counts the ``words`` covered by a repeated n-gram, in O(n log n) time.

    N-grams are first sorted as integers that pack a 32-bit hash and the position. Only those with a duplicate hash are
    expanded to strings and sorted again, so hash collisions do not affect the result.
    """

    def ngram_at(start: str) -> str:
        return ", ".join(
            f"words[{start} + {offset}]" for offset in range(_REPEAT_WINDOW)
        )

    def apply_to_sorted(array: str, expr: str) -> str:
        return f"transform(array(sort_array({array})), sorted -> {expr})[0]"

    def find_duplicates(array: str, key_template: str) -> str:
        key, prev_key, next_key = (
            key_template.format(item)
            for item in ("item", "get(sorted, i - 1)", "get(sorted, i + 1)")
        )
        return apply_to_sorted(
            array,
            f"filter(sorted, (item, i) -> {key} = {prev_key} or {key} = {next_key})",
        )

    positions = f"sequence(0, size(words) - {_REPEAT_WINDOW})"
    packed_hashes = (
        f"transform({positions}, i -> shiftleft(xxhash64({ngram_at('i')}), 32) | i)"
    )
    candidates = f"transform({find_duplicates(packed_hashes, 'shiftright({}, 32)')}, item -> int(item & {2**31 - 1}))"
    ngrams = f"transform({candidates}, i -> struct(concat_ws(' ', {ngram_at('i')}) as phrase, i as start))"
    starts = f"{find_duplicates(ngrams, '{}.phrase')}.start"
    covered_counts = apply_to_sorted(
        starts,
        f"transform(sorted, (at, i) -> least({_REPEAT_WINDOW}, get(sorted, i + 1) - at))",
    )
    return f"if(size(words) <= {_REPEAT_WINDOW}, 0, aggregate({covered_counts}, 0, (total, count) -> total + count))"
