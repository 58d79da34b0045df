"""Byte-pair encoding (BPE) merges with dropout (Provilkov, Emelianenko and Voita, 2020).

Each run of characters has a priority queue of candidate merges, ordered by rank and then by position. The top
candidate is either dropped permanently, based on a keyed hash, or merged, which enqueues the pairs that the new piece
forms with its two neighbours. Short runs are processed together with vectorized operations; long runs use a heap.
"""

import heapq

import numpy as np

from riskloom.llm.piece_model import NO_PIECE, PieceModel

TOMBSTONE = -2
_RUN_BUCKET_WIDTHS = (4, 8, 12, 16, 32, 64)
_UINT64_MASK = 2**64 - 1
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def is_merge_skipped(
    keys: np.ndarray | int, pieces: np.ndarray | int, dropout: float
) -> np.ndarray | bool:
    """Return whether dropout skips each merge into ``pieces``. ``keys`` are the hash keys at the merge boundaries."""
    hashed = ((keys ^ pieces) * _HASH_MULTIPLIER) & _UINT64_MASK
    hashed = ((hashed ^ (hashed >> 32)) * _HASH_MULTIPLIER) & _UINT64_MASK
    return (hashed >> 32) < round(dropout * 2**32)


def merge_runs(
    model: PieceModel,
    symbols: np.ndarray,
    starts: np.ndarray,
    keys: np.ndarray,
    dropout: float,
) -> None:
    """Apply merges in place to the runs beginning at ``starts``. Each piece is stored at its first character's index."""
    lengths = np.diff(starts, append=len(symbols))
    for previous_width, width in zip(
        (1, *_RUN_BUCKET_WIDTHS), _RUN_BUCKET_WIDTHS, strict=False
    ):
        bucket_runs = np.flatnonzero((lengths > previous_width) & (lengths <= width))
        if len(bucket_runs):
            _merge_vectorized(
                model, symbols, starts[bucket_runs], lengths[bucket_runs], keys, dropout
            )
    is_long = lengths > _RUN_BUCKET_WIDTHS[-1]
    for start, length in zip(starts[is_long], lengths[is_long], strict=True):
        run = slice(start, start + length)
        symbols[run] = _merge_with_heap(
            model, symbols[run].tolist(), keys[run].tolist(), dropout
        )


def _merge_vectorized(
    model: PieceModel,
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    keys: np.ndarray,
    dropout: float,
) -> None:
    """Merge runs together, popping each run's top candidate per iteration. Column ``r`` of ``queues`` is for run ``r``."""
    n_runs, stops = len(starts), starts + lengths
    position_bits = (_RUN_BUCKET_WIDTHS[-1] - 1).bit_length()
    empty_entry = model.size << position_bits
    queues = np.full((lengths.max(), n_runs), empty_entry, np.int32)
    entries = queues.reshape(-1)
    candidate_pieces = np.empty(len(symbols), np.int32)
    # Store each piece's character length at both of its ends so that either neighbour can be located.
    sizes = np.ones(len(symbols), np.int8)

    def push_candidates(runs: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        pieces = candidate_pieces[left] = model.merged(symbols[left], symbols[right])
        positions = left - starts[runs]
        entries[positions * n_runs + runs] = (
            model.ranks.take(pieces) << position_bits
        ) + positions

    for position in range(len(queues) - 1):
        runs = np.flatnonzero(lengths > position + 1)
        left = starts[runs] + position
        push_candidates(runs, left, left + 1)

    while len(runs := np.flatnonzero((top := queues.min(axis=0)) < empty_entry)):
        positions = top[runs].astype(np.int64) & (2**position_bits - 1)
        entries[positions * n_runs + runs] = empty_entry
        left = starts[runs] + positions
        right, pieces = left + sizes[left], candidate_pieces[left]

        accepted = np.flatnonzero(
            ~is_merge_skipped(keys[right], pieces.astype(np.uint64), dropout)
        )
        runs, left, right = runs[accepted], left[accepted], right[accepted]
        run_starts = starts[runs]
        end = right + sizes[right]
        symbols[left], symbols[right] = pieces[accepted], TOMBSTONE
        sizes[left] = sizes[end - 1] = (end - left).astype(np.int8)
        entries[(right - run_starts) * n_runs + runs] = empty_entry

        with_neighbor = np.flatnonzero(end < stops[runs])
        push_candidates(runs[with_neighbor], left[with_neighbor], end[with_neighbor])
        with_neighbor = np.flatnonzero(left > run_starts)
        left = left[with_neighbor]
        push_candidates(runs[with_neighbor], left - sizes[left - 1], left)


def _merge_with_heap(
    model: PieceModel, symbols: list[int], keys: list[int], dropout: float
) -> list[int]:
    sizes = [1] * len(symbols)
    heap: list[tuple[int, int, int, int, int]] = []

    def push_candidate(left: int, right: int) -> None:
        piece = model.merges.get(symbols[left] * model.size + symbols[right], NO_PIECE)
        if piece != NO_PIECE:
            heapq.heappush(
                heap,
                (model.ranks.item(piece), left, right, right + sizes[right], piece),
            )

    for left in range(len(symbols) - 1):
        push_candidate(left, left + 1)
    while heap:
        _, left, right, end, piece = heapq.heappop(heap)
        is_stale = (
            TOMBSTONE in (symbols[left], symbols[right]) or right + sizes[right] != end
        )
        if is_stale or is_merge_skipped(keys[right], piece, dropout):
            continue
        symbols[left], symbols[right] = piece, TOMBSTONE
        sizes[left] = sizes[end - 1] = end - left
        if end < len(symbols):
            push_candidate(left, end)
        if left > 0:
            push_candidate(left - sizes[left - 1], left)
    return symbols
