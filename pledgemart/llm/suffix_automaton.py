"""Suffix automaton over one shard of reference passages (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# Words are never empty, so this separator prevents matches from crossing passage boundaries.
_SEPARATOR = b""


class ReferenceShard:
    """Finds spans of a text that occur in this shard at an earlier corpus position.

    Built from (doc_id, start word position, text) passages, which must be in corpus order and must
    not overlap. Each state represents the word sequences with the same set of end positions and
    stores the first of those positions.
    """

    def __init__(self, passages: Iterable[tuple[int, int, bytes]]) -> None:
        symbols, doc_ids, positions = [], [], []
        for doc_id, start, text in passages:
            words = [*text.split(), _SEPARATOR]
            symbols += words
            doc_ids += [doc_id] * len(words)
            positions += range(start, start + len(words))
        self._documents = np.array(doc_ids, np.int64)
        self._positions = np.array(positions, np.int64)
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        self._first_end = [-1]
        self._extend(symbols)

    def matching_statistics(
        self, doc_id: int, start: int, words: list[bytes]
    ) -> np.ndarray:
        """Return the length of the longest sequence ending at each word that also occurs earlier."""
        transitions = self._moves
        link = self._link
        max_len = self._longest
        first_end = self._first_end
        lengths = []
        state = length = 0
        for word, limit in zip(words, self._symbols_before(doc_id, start, len(words))):
            while (target := transitions[state].get(word)) is None or first_end[
                target
            ] >= limit:
                if not state:
                    break
                state = link[state]
                length = max_len[state]
            else:
                state, length = target, length + 1
            lengths.append(length)
        return np.array(lengths, np.int64)

    def maximal_spans(
        self, doc_id: int, start: int, words: list[bytes], min_words: int
    ) -> list[tuple[int, int]]:
        """Return the [start, end) word positions of maximal matches of at least `min_words` words."""
        lengths = self.matching_statistics(doc_id, start, words)
        last_indices = np.flatnonzero(
            (lengths >= min_words) & (np.diff(lengths, append=0) <= 0)
        )
        ends = start + last_indices + 1
        return list(zip((ends - lengths[last_indices]).tolist(), ends.tolist()))

    def _symbols_before(self, doc_id: int, start: int, count: int) -> list[int]:
        low = np.searchsorted(self._documents, doc_id, "left")
        high = np.searchsorted(self._documents, doc_id, "right")
        offsets_in_doc = np.searchsorted(
            self._positions[low:high], np.arange(start, start + count)
        )
        return (low + offsets_in_doc).tolist()

    def _extend(self, symbols: list[bytes]) -> None:
        transitions = self._moves
        link = self._link
        max_len = self._longest
        first_end = self._first_end
        new_state = 0
        for position, symbol in enumerate(symbols):
            state, new_state = new_state, len(transitions)
            transitions.append({})
            link.append(0)
            max_len.append(position + 1)
            first_end.append(position)
            while (
                state >= 0
                and (target := transitions[state].setdefault(symbol, new_state))
                == new_state
            ):
                state = link[state]
            if state < 0:
                continue
            if max_len[target] == max_len[state] + 1:
                link[new_state] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            link.append(link[target])
            max_len.append(max_len[state] + 1)
            first_end.append(first_end[target])
            link[target] = link[new_state] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = link[state]
