"""Test template automata against regular expressions, and license scanning on known examples."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.llm import licenses, queries
from hearthline.llm.license_templates import DEFAULT_TEMPLATES, TEXTS
from hearthline.llm.templates import Automaton, TemplateError, tokenize_words
from tests.llm.support import documents, to_document_rows, write_tables
from tests.support import collect_sorted

# Template fragments built from single-letter words, mapped to their equivalent regexes.
TEMPLATE_PART_PATTERNS = {
    "a": "a",
    "b c": "bc",
    "<<beginOptional>>b<<endOptional>>": "b?",
    "<<beginOptional>>a <<beginOptional>>c<<endOptional>><<endOptional>>": "(ac?)?",
    "<<beginOptional>><<beginOptional>>c<<endOptional>> b<<endOptional>>": "(c?b)?",
    '<<var;name="x";match="a|b c|c">>': "(a|bc|c)",
    '<<var;name="x";match=".+";words="2">>': ".{1,2}",
    '<<var;name="x";match=".*";words="2">>': ".{0,2}",
}
template_parts = st.lists(st.sampled_from(list(TEMPLATE_PART_PATTERNS)), max_size=3)


def render_template(markup: str) -> str:
    return re.sub(
        r'<<var;.*?original="(.*?)".*?>>|<<\w+>>',
        lambda tag: f" {tag[1] or ''} ",
        markup,
    )


@settings(max_examples=500)
@given(template_parts, template_parts, st.text("abc", max_size=12))
def test_automaton_matches_equivalent_regex(prefix_parts, suffix_parts, text):
    parts = [*prefix_parts, "a", *suffix_parts]
    pattern = re.compile("".join(TEMPLATE_PART_PATTERNS[part] for part in parts))
    bounds = range(len(text) + 1)
    spans = {(a, b) for a in bounds for b in bounds if pattern.fullmatch(text[a:b])}
    outermost = [
        s for s in spans if not any(o[0] <= s[0] and s[1] <= o[1] for o in spans - {s})
    ]
    assert Automaton(" ".join(parts)).matches(tokenize_words(" ".join(text))) == sorted(
        outermost
    )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>a<<endOptional>>",
        "a <<beginOptional>>",
        "a <<endOptional>>",
    ],
)
def test_invalid_markup_raises_template_error(markup):
    with pytest.raises(TemplateError):
        Automaton(markup)


def test_default_templates_match_their_rendered_text():
    for template in DEFAULT_TEMPLATES:
        words = tokenize_words(render_template(template.markup))
        assert Automaton(template.markup).matches(words) == [
            (0, len(words))
        ], template.label


def test_scan_allows_different_copyright_holder_but_requires_mandatory_text(spark):
    mit, _, bsd_2, bsd_3 = (render_template(template.markup) for template in TEXTS)
    docs = [
        (1, mit.replace("the authors", "Example Widgets, Inc.").upper()),
        (2, mit.replace("free of charge", "for a charge")),
        (3, bsd_2.replace("1.", "*")),
        (4, "the " * 500_000 + bsd_3),
        (4, None),
        (None, ""),
    ]
    result_df = licenses.scan_licenses(documents(spark, docs)).select(
        "doc_id", "matches.label"
    )
    expected = [
        (1, ["mit"]),
        (2, []),
        (3, ["bsd-2"]),
        (4, []),
        (4, ["bsd-3"]),
        (None, []),
    ]
    assert collect_sorted(result_df) == expected


def test_counts_phrases_separately_from_notices(spark, tmp_path):
    docs = [
        (1, "CC BY-NC; x under the\nMIT License. cc by nc. All rights reserved"),
        (2, "thunder the MIT license, under the MİT license"),
        (3, None),
    ]
    result_df = queries.query_license_labels(
        spark, write_tables(tmp_path, documents=to_document_rows(docs))
    )
    assert collect_sorted(result_df) == [
        (1, 14, 3, 0, 8, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 13 / 14),
        (2, 8, 0, None, None, "", "", 0.0),
        (3, 0, 0, None, None, "", "", 0.0),
    ]
