"""Batched Viterbi decoding with a constant penalty for each label transition."""

import numpy as np

from ledgerlake.llm.words import ranges

# A vectorized step over this many segments costs little more than a step over one.
_MAX_SPLITS = 256


def decode_spans(
    scores: np.ndarray, bounds: np.ndarray, penalty: float, min_segment: int = 256
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted start indices and the labels of the spans on each sequence's best path.

    Args:
        scores: Emission score of each label (row) at each position (column). Must be finite.
        bounds: Start index of each sequence, followed by the total number of positions.
        penalty: Cost subtracted from a path's score for each label change.
        min_segment: Minimum distance between splits of a sequence. Does not affect the result.
    """
    gaps = _compute_score_gaps(
        scores, bounds, penalty, max(min_segment, scores.shape[1] // _MAX_SPLITS)
    )
    # When backtracking, a path keeps its label until the gap exceeds the penalty, forcing a switch.
    switch_points = np.where(
        gaps < -penalty, np.arange(gaps.shape[1], dtype=np.int32), np.int32(-1)
    )
    last_switch = np.maximum.accumulate(switch_points, axis=1)
    spans = [np.empty((2, 0), int)]
    sequence_starts, ends = bounds[:-1], bounds[1:]
    while (is_active := ends > sequence_starts).any():
        sequence_starts = sequence_starts[is_active]
        ends = ends[is_active]
        labels = gaps[:, ends - 1].argmax(axis=0)
        ends = np.maximum(last_switch[labels, ends - 1] + 1, sequence_starts)
        spans.append(np.stack([ends, labels]))
    starts, labels = np.concatenate(spans, axis=1)
    order = np.argsort(starts)
    return starts[order], labels[order]


def _compute_score_gaps(
    scores: np.ndarray, bounds: np.ndarray, penalty: float, stride: int
) -> np.ndarray:
    """Compute the best path score per label and position, relative to the best at that position.

    Long sequences are split into segments that are processed in parallel. A segment is recomputed
    until its initial state matches the previous segment's final state, so the result is exact.
    Gaps beyond the penalty are equivalent, so a segment soon stops depending on its initial state
    and two passes nearly always suffice (Maleki, Musuvathi and Mytkowicz, PPoPP 2014).
    """
    splits = np.arange(0, scores.shape[1], stride)
    splits = splits[
        splits - bounds[np.searchsorted(bounds, splits, "right") - 1] >= stride
    ]
    edges = np.union1d(bounds, splits)
    starts = edges[:-1]
    lengths = np.diff(edges)
    is_continuation = np.isin(edges[:-1], splits)
    gaps = np.empty_like(scores)
    initial_gaps = np.zeros((len(scores), len(starts)), scores.dtype)
    stale = np.ones(len(starts), bool)
    while stale.any():
        positions, new_gaps = _forward_pass(
            scores, starts[stale], lengths[stale], initial_gaps[:, stale], penalty
        )
        gaps[:, positions] = new_gaps
        boundary_gaps = np.where(
            is_continuation, np.maximum(gaps[:, starts - 1], -penalty), 0
        )
        stale = (boundary_gaps != initial_gaps).any(axis=0)
        initial_gaps = boundary_gaps
    return gaps


def _forward_pass(
    scores: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    initial_gaps: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments' positions and score gaps, given each segment's initial gaps.

    Positions are laid out in time-major order, longest segment first, so that each step across
    all segments is a single slice.
    """
    length_order = np.argsort(-lengths, kind="stable")
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    segment_ids = length_order[ranges(np.zeros_like(n_active), n_active)]
    positions = starts[segment_ids] + np.repeat(np.arange(len(n_active)), n_active)
    gaps = scores.take(positions, axis=1)
    prev_gaps = initial_gaps[:, length_order]
    for end, n in zip(np.cumsum(n_active).tolist(), n_active.tolist(), strict=True):
        step_gaps = gaps[:, end - n : end]
        step_gaps += np.maximum(prev_gaps[:, :n], -penalty)
        step_gaps -= np.maximum.reduce(step_gaps)
        prev_gaps = step_gaps
    return positions, gaps
