"""The forward-backward algorithm for a single long linear chain."""

from __future__ import annotations

import math

import numpy as np


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scaled forward and backward messages, both excluding the emission at their own position.

    ``emissions`` holds potentials indexed by (state, position), and ``transitions`` holds positive potentials
    indexed by (state, next state). The chain is split into blocks and vectorized across them. Each block is first
    reduced to a transfer matrix, used to compute the exact incoming messages, so splitting does not affect the result.
    """
    num_states, length = emissions.shape
    block_size = max(1, math.isqrt(length // 4))
    num_blocks = -(-length // block_size)
    # Normalize each state's transitions to sum to one, so padding the last block does not affect any message.
    scale_factors = np.ones(emissions.shape)
    scale_factors[:, :-1] = transitions.sum(axis=1, keepdims=True)
    transitions = transitions / transitions.sum(axis=1, keepdims=True)
    padded = np.ones((num_states, num_blocks * block_size))
    padded[:, :length] = emissions * scale_factors
    block_emissions = np.ascontiguousarray(
        padded.reshape(num_states, num_blocks, block_size).transpose(2, 0, 1)
    )

    # Axes: (last state, first state, block).
    transfer = np.eye(num_states)[:, :, None] * block_emissions[0]
    for emission in block_emissions[1:]:
        transfer = (transitions.T @ transfer.reshape(num_states, -1)).reshape(
            transfer.shape
        )
        transfer *= (emission / transfer.sum(axis=(0, 1)))[:, None, :]

    forward = _propagate_messages(
        block_emissions, transfer.transpose(2, 0, 1), transitions.T
    )
    backward = _propagate_messages(
        block_emissions[::-1, :, ::-1], transfer.transpose(2, 1, 0)[::-1], transitions
    )[::-1, :, ::-1]
    forward, backward = (
        messages.transpose(1, 2, 0).reshape(num_states, -1)[:, :length]
        for messages in (forward, backward)
    )
    return forward, backward * scale_factors


def _propagate_messages(
    block_emissions: np.ndarray, transfers: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Propagate messages sequentially across block boundaries, then within all blocks at once."""
    messages = np.empty(block_emissions.shape)
    incoming = np.ones(len(transitions))
    for block, transfer in enumerate(transitions @ transfers):
        messages[0, :, block] = incoming
        incoming = transfer @ incoming
        incoming /= incoming.sum()
    for position in range(1, len(block_emissions)):
        unnormalized = transitions @ (
            messages[position - 1] * block_emissions[position - 1]
        )
        messages[position] = unnormalized / unnormalized.sum(axis=0)
    return messages
