"""A lexicon mapping words to token id lists, stored as a minimal acyclic transducer (Mihov and Maurel, 2001).

Each arc consumes one byte and emits ids. Ids are emitted as soon as they are common to all words reachable through an
arc, which lets equivalent states be merged, so words share suffixes as well as prefixes. The automaton is a single
flat array that is searched in place in a memory-mapped file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from pricetide.llm.batches import (
    to_list_array,
    byte_view,
    concat_lists,
    lengths_to_offsets,
)

# Sentinel byte that terminates every word. It never occurs in UTF-8.
_END_OF_WORD = 0xFF
_CELL_DTYPE = np.dtype("<i8")


def compile_lexicon(entries: Mapping[str, Sequence[int]]) -> bytes:
    """Build and serialize the minimal :class:`Transducer` that maps exactly these words to their ids."""
    states: dict[tuple, int] = {}

    def build_state(
        sorted_entries: list[tuple[bytes, tuple]], depth: int, emitted_count: int
    ) -> int:
        arcs = []
        for byte, group in groupby(sorted_entries, lambda entry: entry[0][depth]):
            group = list(group)
            common_ids = (
                commonprefix([ids for _, ids in group])
                if len(group) > 1
                else group[0][1]
            )
            arcs.append(
                (
                    byte,
                    build_state(
                        [] if byte == _END_OF_WORD else group,
                        depth + 1,
                        len(common_ids),
                    ),
                    common_ids[emitted_count:],
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(
            (word.encode() + bytes([_END_OF_WORD]), tuple(ids))
            for word, ids in entries.items()
        ),
        0,
        0,
    )
    arcs = [
        (state << 8 | byte, target, ids)
        for state, out_arcs in enumerate(states)
        for byte, target, ids in out_arcs
    ]
    keys, targets, outputs = zip(*arcs, (len(states) << 8, start, ()))
    cells = [
        start,
        len(keys),
        *keys,
        *targets,
        *lengths_to_offsets(list(map(len, outputs))),
    ]
    return np.array(
        cells + [token for ids in outputs for token in ids], _CELL_DTYPE
    ).tobytes()


class Transducer:
    """A compiled, memory-mapped lexicon. All workers on a machine share one copy through the OS page cache.

    File layout: the start state, the arc count, the arc keys (state and byte, ascending, ending with a sentinel
    greater than all other keys), the arc targets, the offsets of each arc's output ids, and the ids themselves.
    """

    def __init__(self, path: str):
        cells = np.asarray(np.memmap(path, _CELL_DTYPE, "r"))
        self._start, arc_count = cells[:2]
        self._keys, self._targets, offsets, ids = np.split(
            cells[2:], [arc_count, 2 * arc_count, 3 * arc_count + 1]
        )
        self._outputs = to_list_array(ids, offsets)

    @property
    def state_count(self) -> int:
        """The number of states, including the final state."""
        return int(self._keys[-1] >> 8)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.LargeListArray]:
        """Return a mask of the words found in the lexicon, and their ids. Traversal is vectorized across words."""
        data, offsets = byte_view(words)
        input_bytes = np.insert(data, offsets[1:], _END_OF_WORD)
        offsets = offsets + np.arange(len(offsets))
        arcs_taken = np.full(len(input_bytes), -1)
        positions = offsets[:-1]
        states = np.full(len(words), self._start)
        while len(positions):
            keys = states << 8 | input_bytes[positions]
            arcs = np.searchsorted(self._keys, keys)
            has_arc = self._keys[arcs] == keys
            arcs_taken[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (input_bytes[positions] != _END_OF_WORD)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        found = arcs_taken[offsets[1:] - 1] >= 0
        paths = to_list_array(arcs_taken, offsets).filter(found)
        ids = concat_lists(self._outputs.take(paths.values), paths.offsets.to_numpy())
        return found, ids.cast(pa.large_list(pa.int32()))
