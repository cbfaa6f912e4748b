"""Detect license text using templates with optional groups and wildcards.

Each template compiles to a word-level automaton. A span matches only if all mandatory words
appear exactly as in the template, ignoring case, punctuation and line breaks. Matching is
vectorized over all start positions in a batch and requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from auditloom.llm import license_templates
from auditloom.llm.arrays import reduce_lists, to_lists, to_struct
from auditloom.llm.batches import apply_kernel, sanitized_text, with_struct_fields
from auditloom.llm.words import NOT_LETTERS_OR_DIGITS, find_indices, split_words

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MARKUP = (
    rf"<[^<>:]*:(?P<least>\d+)-(?P<most>\d+)>|(?P<words>{_WORD}(?:\|{_WORD})*)|[][<>]"
)

# Number of matched literal template words that gives a score of 0.5.
HALF_SCORE_WORDS = 2


class Transition(NamedTuple):
    """A transition to a later state that consumes one of `words`, or any `width` words if `words` is empty."""

    target: int
    width: int
    words: tuple[str, ...] = ()


# Outgoing transitions per state. State 0 is the start state and the last is the accepting state.
Automaton = list[list[Transition]]


def compile_template(template: str) -> Automaton:
    """Compile a template to an automaton. Every word is mandatory unless it uses the following syntax.

    `[wording]` is optional and may be nested, `<name:1-5>` matches
    any one to five words, and `license|licence` matches either word.
    """
    states: Automaton = [[]]
    open_groups = []
    for token in re.finditer(_MARKUP, template.encode().lower().decode()):
        next_state = len(states)
        if token["words"]:
            states[-1].append(
                Transition(next_state, 1, tuple(token["words"].split("|")))
            )
        elif token["most"]:
            states[-1] += [
                Transition(next_state, width)
                for width in range(int(token["least"]), int(token["most"]) + 1)
            ]
        elif token[0] == "[":
            open_groups.append(states[-1])
            continue
        elif token[0] == "]" and open_groups:
            open_groups.pop().append(Transition(next_state, 0))
            states[-1].append(Transition(next_state, 0))
        else:
            raise ValueError(f"Stray {token[0]!r} in the template {template!r}")
        states.append([])
    if open_groups:
        raise ValueError(
            f"An optional region is not closed in the template {template!r}"
        )

    literal_free_states = {0}
    for state, transitions in enumerate(states):
        literal_free_states |= {
            edge.target
            for edge in transitions
            if state in literal_free_states and not edge.words
        }
    if len(states) - 1 in literal_free_states:
        raise ValueError(f"The template {template!r} has no mandatory word")
    return states


class _Batch:
    """A tokenized batch with a positional index of the words that occur in templates."""

    def __init__(self, texts: pa.Array, vocabulary: list[str]):
        words = split_words(texts, NOT_LETTERS_OR_DIGITS)
        self.bounds = words.bounds
        self.number_of = {word: word_id for word_id, word in enumerate(vocabulary)}
        self.numbers = np.append(
            find_indices(words.distinct, pa.array(vocabulary, pa.string()))[
                words.codes
            ],
            -1,
        )
        positions = np.flatnonzero(self.numbers >= 0)
        positions = positions[np.argsort(self.numbers[positions], kind="stable")]
        self.places = np.split(
            positions,
            np.searchsorted(self.numbers[positions], np.arange(1, len(vocabulary))),
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def possible_starts(self, automaton: Automaton) -> np.ndarray:
        """Return the start positions from which the automaton can match its first literal word."""
        skip_widths = [{0}, *(set() for _ in automaton[1:])]
        starts = []
        for widths, transitions in zip(skip_widths, automaton):
            for edge in transitions if widths else ():
                starts += [
                    self.places[self.number_of[word]] - width
                    for word in edge.words
                    for width in widths
                ]
                skip_widths[edge.target] |= {
                    width + edge.width for width in widths if not edge.words
                }
        starts = np.concatenate(starts)
        return starts[starts >= 0]

    def accepted(self, automaton: Automaton) -> np.ndarray:
        """Return the longest match from each start position, as rows of (start, stop, literal word count)."""
        starts = self.possible_starts(automaton)
        runs_by_state = [[np.empty((0, 3), np.int64)] for _ in automaton]
        runs_by_state[0].append(
            np.column_stack([starts, starts, np.zeros_like(starts)])
        )
        for incoming, transitions in zip(runs_by_state, automaton):
            runs = (
                np.unique(np.concatenate(incoming), axis=0)
                if len(incoming) > 2 or not transitions
                else incoming[-1]
            )
            for edge in transitions if len(runs) else ():
                active = runs
                if edge.words:
                    active = runs[
                        np.isin(
                            self.numbers[runs[:, 1]],
                            [self.number_of[word] for word in edge.words],
                        )
                    ]
                active = active + (0, edge.width, bool(edge.words))
                runs_by_state[edge.target].append(
                    active[active[:, 1] <= self.bounds[self.text_at(active[:, 0]) + 1]]
                )
        return runs[np.diff(runs[:, 0], append=-1) != 0]


def _scan_batch(
    labels: list[str], automata: list[Automaton], texts: pa.Array
) -> pa.StructArray:
    vocabulary = {
        word
        for automaton in automata
        for state in automaton
        for edge in state
        for word in edge.words
    }
    batch = _Batch(texts, sorted(vocabulary))
    template_runs = [batch.accepted(automaton) for automaton in automata]
    template_idx = np.repeat(
        np.arange(len(template_runs)), list(map(len, template_runs))
    )
    runs = np.concatenate(template_runs)
    order = np.argsort(runs[:, 0], kind="stable")
    start, stop, matched_words = runs[order].T
    text_start = batch.bounds[batch.text_at(start)]
    match_offsets = np.searchsorted(start, batch.bounds)
    label = pa.array(labels).take(template_idx[order])
    matches = to_struct(
        label=label,
        start=start - text_start,
        stop=stop - text_start,
        matched_words=matched_words,
    )
    return to_struct(
        n_words=np.diff(batch.bounds),
        license_matches=to_lists(matches, match_offsets),
        license_score=1
        - 0.5
        ** (reduce_lists(np.maximum, matched_words, match_offsets) / HALF_SCORE_WORDS),
    )


def scan(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = license_templates.ALL,
    text: str = "text",
) -> DataFrame:
    """Match texts against (label, template) pairs and add `n_words`, `license_matches` and `license_score`.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Each match has a `label`, a word
    range [`start`, `stop`) and the number of literal template words matched. All matches, including overlapping ones,
    are reported regardless of text length, sorted by start position and then by template order.
    The score is 0 without a match and approaches 1 as the best match's literal word count grows.

    Null text is treated as empty. Rows are processed independently, so duplicates are preserved and empty input
    gives empty output. Existing columns are preserved unless they share a name with an added column.
    """
    labels, automata = zip(
        *((label, compile_template(template)) for label, template in templates)
    )
    matches_type = (
        "array<struct<label string, start long, stop long, matched_words long>>"
    )
    schema = f"n_words long, license_matches {matches_type}, license_score double"
    return with_struct_fields(
        docs,
        apply_kernel(
            sanitized_text(text), lambda: partial(_scan_batch, labels, automata), schema
        ),
    )
