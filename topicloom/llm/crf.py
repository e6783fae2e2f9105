"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

import numpy as np

from topicloom.llm.arrays import counts_to_offsets, parent_indices, concat_ranges


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts summed over all sequences.

    ``scores`` has one row per word and one column per label, and ``offsets`` marks the sequence boundaries. Words are
    packed in time-major order, longest sequence first, so one matrix product advances every active sequence.
    """
    lengths = np.diff(offsets)
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    time_steps = concat_ranges(np.zeros_like(lengths), lengths)
    batch_sizes = np.bincount(time_steps)
    step_offsets = counts_to_offsets(batch_sizes)
    packed_idx = step_offsets[time_steps] + length_rank[parent_indices(offsets)]

    exp_transitions = np.exp(transitions - transitions.max())
    ones = np.ones((len(transitions), 1), scores.dtype)
    emissions = np.empty_like(scores)
    emissions[packed_idx] = np.exp(scores - scores.max(axis=1, keepdims=True))
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    step_pairs = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            batch_sizes[1:].tolist(),
        )
    )
    for prev_start, start, batch_size in step_pairs:
        alpha = forward[start : start + batch_size]
        alpha *= forward[prev_start : prev_start + batch_size] @ exp_transitions
        alpha /= alpha @ ones
    for prev_start, start, batch_size in reversed(step_pairs):
        beta = (
            emissions[start : start + batch_size] * backward[start : start + batch_size]
        ) @ exp_transitions.T
        np.divide(beta, beta @ ones, out=backward[prev_start : prev_start + batch_size])

    dst_idx = np.arange(np.count_nonzero(lengths), len(scores))
    src = forward[dst_idx - np.repeat(batch_sizes[:-1], batch_sizes[1:])]
    dst = (emissions * backward)[dst_idx]
    expected_counts = exp_transitions * (
        src.T @ (dst / ((src @ exp_transitions * dst) @ ones))
    )
    forward *= backward
    return (forward / (forward @ ones))[packed_idx], expected_counts
