"""Licence detection using word-level template matching.

Each template's automaton runs in a single pass, and only on texts that contain all of its mandatory
words. Rows are processed independently, regardless of id, and without a shuffle. Null texts have no
words and no matches. Empty input produces an empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from hearthline.llm.batches import apply_to_texts
from hearthline.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from hearthline.llm.templates import Automaton, tokenize_words

_MATCH_SCHEMA = "struct<start: bigint, stop: bigint, label: string, kind: string>"
_SCAN_SCHEMA = (
    f"struct<n_words: bigint, matches: array<{_MATCH_SCHEMA}>, coverage: double>"
)


def _count_covered_words(matches: list[tuple]) -> int:
    num_covered = max_stop = 0
    for start, stop, *_ in matches:
        num_covered += max(0, stop - max(start, max_stop))
        max_stop = max(max_stop, stop)
    return num_covered


def license_scan(
    text: Column | str = "text",
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
) -> Column:
    """Return a struct of ``n_words``, sorted ``matches`` and their word ``coverage`` for each text.

    Each match spans the word range ``[start, stop)`` and carries its template's ``label`` and
    ``kind``. Matches from different templates may overlap.
    """
    automata = [(Automaton(markup), label, kind) for label, kind, markup in templates]
    mandatory_words = set().union(*(automaton.mandatory for automaton, *_ in automata))

    def scan_text(text: bytes) -> tuple:
        words = tokenize_words(text)
        present_words = mandatory_words.intersection(words)
        matches = sorted(
            (*span, label, kind)
            for automaton, label, kind in automata
            if automaton.mandatory <= present_words
            for span in automaton.matches(words)
        )
        return len(words), matches, _count_covered_words(matches) / max(1, len(words))

    return apply_to_texts(lambda texts: list(map(scan_text, texts)), text, _SCAN_SCHEMA)


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES
) -> DataFrame:
    """Return ``doc_id`` and the flattened :func:`license_scan` result for each row."""
    scanned_df = docs.select("doc_id", license_scan("text", templates).alias("scan"))
    return scanned_df.select("doc_id", "scan.*")
