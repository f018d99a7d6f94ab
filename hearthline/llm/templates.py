"""Text templates with optional and replaceable regions, compiled to word-level automata.

Templates use the SPDX License List markup::

    <<beginOptional>> may be left out <<endOptional>>
    <<var;name="holder";original="the authors";match=".+">>

Optional regions can be nested. A ``match`` of literal alternatives, such as ``is|are``, accepts
only those alternatives. Any other pattern is a wildcard for up to ``words="..."`` words, and can
match zero words only if the pattern matches the empty string. All other text is mandatory and must
match word for word. Case, punctuation and whitespace are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from hearthline.errors import HearthlineError
from hearthline.llm.words import ALPHANUMERIC_TABLE

MAX_WILDCARD_WORDS = 20

_MARKUP_PATTERN = re.compile(r'<<((?:"[^"]*"|[^">])*)>>')
_ATTRIBUTE_PATTERN = re.compile(r'(\w+)="([^"]*)"')
_ALTERNATIVES_PATTERN = re.compile(r"[\w |/-]*")
_ANY_WORD = None


class TemplateError(HearthlineError):
    """Raised when a template has invalid markup or no mandatory words."""


def tokenize_words(text: str | bytes) -> list[bytes]:
    """Split text into the normalized words used as automaton input."""
    return (
        (text.encode() if isinstance(text, str) else text)
        .translate(ALPHANUMERIC_TABLE)
        .split()
    )


class Automaton:
    """A nondeterministic finite automaton (NFA) accepting the word sequences of one template.

    States are numbered in template order, and all transitions go forward. ``mandatory`` holds the
    words that every accepted text must contain.
    """

    def __init__(self, template: str) -> None:
        self._moves: list[list[tuple[bytes | None, int]]] = [[]]
        self._skips: list[set[int]] = [set()]
        self.mandatory: set[bytes] = set()
        optional_stack = []
        for index, part in enumerate(_MARKUP_PATTERN.split(template)):
            kind = part.partition(";")[0] if index % 2 else "text"
            if kind == "text":
                self._chain(self._last, tokenize_words(part))
                self.mandatory.update(() if optional_stack else tokenize_words(part))
            elif kind == "var":
                self._replaceable(dict(_ATTRIBUTE_PATTERN.findall(part)))
            elif kind == "beginOptional":
                optional_stack.append(self._last)
            elif kind == "endOptional" and optional_stack:
                self._skips[optional_stack.pop()].add(self._last)
            else:
                raise TemplateError(f"<<{part}>> is unknown or out of place.")
        if optional_stack or not self.mandatory:
            raise TemplateError(
                "A template must close its regions and have mandatory words."
            )
        for state in reversed(range(len(self._skips))):
            self._skips[state] = {state}.union(
                *(self._skips[dest] for dest in self._skips[state])
            )
        self._first_words = {
            word for state in self._skips[0] for word, _ in self._moves[state]
        }

    @property
    def _last(self) -> int:
        return len(self._moves) - 1

    def _chain(self, state: int, words: Sequence[bytes | None]) -> int:
        for word in words:
            self._moves[state].append((word, self._last + 1))
            self._moves.append([])
            self._skips.append(set())
            state = self._last
        return state

    def _replaceable(self, attributes: dict[str, str]) -> None:
        start = self._last
        pattern = attributes.get("match", ".+")
        if _ALTERNATIVES_PATTERN.fullmatch(pattern):
            exit_states = [
                self._chain(start, tokenize_words(alt)) for alt in pattern.split("|")
            ]
        else:
            self._chain(
                start, [_ANY_WORD] * int(attributes.get("words", MAX_WILDCARD_WORDS))
            )
            exit_states = range(
                start if re.fullmatch(pattern, "") else start + 1, self._last
            )
        for state in exit_states:
            self._skips[state].add(self._last)

    def matches(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the (start, stop) word offsets of every match not contained in another match."""
        spans = []
        for start, stop in self._accepted(words):
            while spans and spans[-1][0] >= start:
                spans.pop()
            spans.append((start, stop))
        return spans

    def _accepted(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield accepted spans in one NFA pass, tracking each active state's earliest start."""
        active_states = {}
        starts_with_wildcard = _ANY_WORD in self._first_words
        for position, word in enumerate(words):
            if starts_with_wildcard or word in self._first_words:
                active_states = dict.fromkeys(self._skips[0], position) | active_states
            elif not active_states:
                continue
            next_states = {}
            for state, start in active_states.items():
                for label, target in self._moves[state]:
                    if label is _ANY_WORD or label == word:
                        for dest in self._skips[target]:
                            next_states[dest] = min(start, next_states.get(dest, start))
            if self._last in next_states:
                yield next_states[self._last], position + 1
            active_states = next_states
