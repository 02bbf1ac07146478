"""SentencePiece segmentation lattice, represented as max-plus transfer matrices between split points.

The state at a split point is the piece that covers the preceding character. Entry (i, j) of a chunk's matrix is the
score of the best segmentation from start state i to end state j, or negative infinity if the model allows none. A
unigram model allows every segmentation. A BPE model allows one only if its merges would leave every pair of
adjacent pieces unchanged, which holds for exactly one path (Berglund and van der Merwe, "Formalizing BPE
tokenization", 2023). In both cases, the best path matches the model's own encoding of the whole text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

# Appending these bytes to a serialized model disables its character map, dummy prefix and whitespace trimming.
_NO_NORMALIZATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

Span = tuple[int, int]


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the matrices of two consecutive chunks using the max-plus product, which is associative."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state at every split point, including the first and last.

    A pairwise tree reduction multiplies adjacent matrices until one remains. A top-down pass then uses each
    product's known start and end states to choose the state between its two factors.
    """
    levels = [list(matrices)]
    while len(level := levels[-1]) > 1:
        levels.append(
            [*map(max_plus, level[::2], level[1::2]), *level[len(level) // 2 * 2 :]]
        )
    states = [0, int(levels.pop()[0][0].argmax())]
    for level in reversed(levels):
        level_states = states[:1]
        for left, (start_state, end_state) in zip(
            range(0, len(level), 2), pairwise(states)
        ):
            if left + 1 < len(level):
                level_states.append(
                    int(
                        (
                            level[left][start_state] + level[left + 1][:, end_state]
                        ).argmax()
                    )
                )
            level_states.append(end_state)
        states = level_states
    return states


class Lattice:
    """Segmentation lattice over normalized text.

    Split points must be at least ``2 * longest`` characters apart, with ``longest`` more characters of context.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(
            model_proto=model + _NO_NORMALIZATION
        )
        ids = list(range(processor.vocab_size()))
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        is_special = np.any([check(ids) for check in special_checks], axis=0)
        self._ids = {
            piece: id_
            for id_, piece in enumerate(processor.id_to_piece(ids))
            if not is_special[id_]
        }
        self._scores = np.array(processor.get_score(ids))
        self._is_bpe = not _is_unigram_model(processor)
        self._remembered = lru_cache(256)(self._transfer)
        self.longest = max(map(len, self._ids))
        self.normalize = SentencePieceProcessor(model_proto=model).normalize

    def states(self, text: str, pos: int) -> list[Span]:
        """Return the piece spans that may cover the character before ``pos``. Position 0 has one empty state."""
        starts = range(max(pos - self.longest, 0), pos)
        spans = (
            (start, stop)
            for start in starts
            for stop in range(pos, min(start + self.longest, len(text)) + 1)
        )
        pieces = [
            (start, stop)
            for start, stop in spans
            if stop - start == 1 or text[start:stop] in self._ids
        ]
        return pieces or [(0, 0)]

    def transfer(self, text: str, start: int, stop: int) -> np.ndarray:
        """Return the transfer matrix between two split points, up to a constant that does not affect the best path."""
        offset = max(start - self.longest, 0)
        return self._remembered(
            text[offset : stop + self.longest], start - offset, stop - offset
        )

    def backtrace(self, text: str, entry: Span, exit_: Span) -> list[int]:
        """Return the token ids on the best path from piece ``entry`` (exclusive) to piece ``exit_`` (inclusive)."""
        return self._processor.encode(text[entry[1] : exit_[0]]) + self._piece(
            text, exit_
        )

    def _transfer(self, text: str, start: int, stop: int) -> np.ndarray:
        entries = self.states(text, start)
        exits = self.states(text, stop)
        inner = range(max(end for _, end in entries), exits[0][0] + 1)
        first, last = (
            self._forced_break(text, positions[: 2 * self.longest])
            for positions in (inner, inner[::-1])
        )
        if first is not None and last is not None:
            # All paths coincide between the first and last forced token boundaries.
            entry_scores = [
                self._score(text, entry, (first, first)) for entry in entries
            ]
            return np.add.outer(
                entry_scores,
                [self._score(text, (last, last), exit_) for exit_ in exits],
            )
        if stop - start >= 4 * self.longest:
            middle = (start + stop) // 2
            return max_plus(
                self.transfer(text, start, middle), self.transfer(text, middle, stop)
            )
        return np.array(
            [[self._score(text, entry, exit_) for exit_ in exits] for entry in entries]
        )

    def _forced_break(self, text: str, positions: range) -> int | None:
        """Return the first position that no piece crosses, or None if there is none."""
        return next(
            (
                pos
                for pos in positions
                if all(stop == pos for _, stop in self.states(text, pos))
            ),
            None,
        )

    def _score(self, text: str, entry: Span, exit_: Span) -> float:
        ids = self.backtrace(text, entry, exit_)
        if (
            self._is_bpe
            and self._processor.encode(text[entry[0] : exit_[1]])
            != self._piece(text, entry) + ids
        ):
            return -np.inf
        return self._scores[ids].sum()

    def _piece(self, text: str, span: Span) -> list[int]:
        """Return a piece's token id, or the byte fallback ids for an out-of-vocabulary character."""
        piece = text[slice(*span)]
        return (
            [self._ids[piece]] if piece in self._ids else self._processor.encode(piece)
        )


def _is_unigram_model(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best encoding support, since the library does not expose the model type."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True
