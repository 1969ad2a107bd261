"""A minimal acyclic finite-state transducer (FST) mapping word bytes to token ids (Mihov and Maurel, 2001).

Each id is emitted as soon as the input prefix determines it. Different prefixes then often lead to equivalent
states, so words share suffixes as well as prefixes.

The compiled form is one array of little-endian 64-bit integers, usable directly from a memory-mapped file:
the number of arcs, the start state, each arc's key (state and label, ascending), each arc's target, the offsets
of the arcs' outputs, and the outputs.
"""

import os
from collections.abc import Iterable, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa

from foreglass.llm.batches import (
    get_utf8_buffers,
    group_into_lists,
    lengths_to_offsets,
    ranges,
)

CELL_DTYPE = "<i8"
_LABELS = 256
# Safe as a sentinel because this byte never occurs in valid UTF-8.
_END_OF_WORD = 0xFF


def compile_transducer(entries: Iterable[tuple[str, Sequence[int]]]) -> np.ndarray:
    """Compile ``(word, token ids)`` pairs into a transducer. Words must be unique."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        words: list[tuple[bytes, tuple]], n_read: int, n_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(words, lambda word: word[0][n_read]):
            group = list(group)
            output_prefix = os.path.commonprefix([ids for _, ids in group])
            target = (
                0
                if label == _END_OF_WORD
                else build_state(group, n_read + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(
            (word.encode() + bytes([_END_OF_WORD]), tuple(ids)) for word, ids in entries
        ),
        0,
        0,
    )
    keys = [
        state * _LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [output for arcs in states for _, _, output in arcs]
    offsets = lengths_to_offsets([len(output) for output in outputs])
    return np.array(
        [
            len(keys),
            start,
            *keys,
            *targets,
            *offsets,
            *(i for output in outputs for i in output),
        ],
        CELL_DTYPE,
    )


def transduce(
    fst: np.ndarray, words: pa.StringArray
) -> tuple[np.ndarray, pa.ListArray]:
    """Look up all words in one vectorised traversal. Return a mask of the accepted words and their token ids."""
    n_arcs, start = fst[:2]
    keys, targets, output_offsets, outputs = np.split(
        fst[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
    )
    data, offsets = get_utf8_buffers(words)
    labels = np.insert(data, offsets[1:], _END_OF_WORD)

    accepted = np.zeros(len(words), bool)
    active = np.arange(len(words) if n_arcs else 0)
    states = np.full(len(active), start)
    positions = offsets[active] + active
    word_indices = [active[:0]]
    visited_arcs = [active[:0]]
    while len(active):
        lookup_keys = states * _LABELS + labels[positions]
        arcs = np.searchsorted(keys, lookup_keys).clip(max=n_arcs - 1)
        has_arc = keys[arcs] == lookup_keys
        active = active[has_arc]
        positions = positions[has_arc]
        arcs = arcs[has_arc]
        word_indices.append(active)
        visited_arcs.append(arcs)
        at_end = labels[positions] == _END_OF_WORD
        accepted[active[at_end]] = True
        active = active[~at_end]
        positions = positions[~at_end] + 1
        states = targets[arcs[~at_end]]

    word_indices = np.concatenate(word_indices)
    visited_arcs = np.concatenate(visited_arcs)
    lengths = (
        output_offsets[visited_arcs + 1] - output_offsets[visited_arcs]
    ) * accepted[word_indices]
    ids = outputs[ranges(output_offsets[visited_arcs], lengths)].astype(np.int32)
    return accepted, group_into_lists(
        ids, np.repeat(word_indices, lengths), len(words)
    ).filter(accepted)
