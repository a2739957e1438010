"""Forward-backward inference for a batch of linear chains concatenated into one array."""

from dataclasses import dataclass

import numpy as np

LANE_STEPS = 96


@dataclass(frozen=True)
class Beliefs:
    """Unary potentials and incoming forward and backward messages, indexed by step and label."""

    potentials: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    transitions: np.ndarray
    opens: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each step."""
        joint = self.forward * self.potentials * self.backward
        return joint / (joint @ np.ones(joint.shape[1], joint.dtype))[:, None]

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        same_chain = ~self.opens[1:]
        prev_weights = (self.forward * self.potentials)[:-1][same_chain]
        next_weights = (self.potentials * self.backward)[1:][same_chain]
        normalizers = ((prev_weights @ self.transitions) * next_weights).sum(
            axis=1, keepdims=True
        )
        return self.transitions * ((prev_weights / normalizers).T @ next_weights)


def scores_to_potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate the label scores, scaling each row so that its maximum is 1."""
    return np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)


def forward_backward(
    potentials: np.ndarray, transition_scores: np.ndarray, is_start: np.ndarray
) -> Beliefs:
    """Run forward-backward. ``potentials`` has one row per step, and ``is_start`` marks each chain's first step."""
    transitions = np.exp(transition_scores - transition_scores.max()).astype(np.float32)
    forward = _propagate_messages(potentials, transitions, is_start)
    backward = _propagate_messages(
        potentials[::-1], transitions.T, np.roll(is_start, -1)[::-1]
    )[::-1]
    return Beliefs(potentials, forward, backward, transitions, is_start)


def _propagate_messages(
    potentials: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the message that each step receives from the previous step.

    Steps are split into fixed-length lanes and vectorized across them, so one long chain is as fast as many short
    ones. A lane is recomputed whenever its input message from the previous lane changes, until convergence.
    """
    num_steps, num_labels = potentials.shape
    padding = -num_steps % LANE_STEPS
    padded_potentials = np.pad(
        potentials, ((0, padding), (0, 0)), constant_values=1
    ).reshape(-1, LANE_STEPS, num_labels)
    padded_is_start = np.pad(is_start, (0, padding)).reshape(-1, LANE_STEPS)
    messages = np.empty_like(padded_potentials)
    lane_inputs = np.ones((num_labels, len(padded_potentials) + 1), np.float32)
    active_lanes = np.arange(len(padded_potentials))
    while len(active_lanes):
        lane_potentials = padded_potentials[active_lanes].transpose(1, 2, 0).copy()
        lane_is_start = padded_is_start[active_lanes].T.copy()
        lane_messages = np.empty_like(lane_potentials)
        message = lane_inputs[:, active_lanes]
        for step in range(LANE_STEPS):
            lane_messages[step] = np.where(lane_is_start[step], 1, message)
            message = transitions.T @ (lane_messages[step] * lane_potentials[step])
            message /= message.sum(axis=0)
        messages[active_lanes] = lane_messages.transpose(2, 0, 1)
        changed = ~np.isclose(
            message, lane_inputs[:, active_lanes + 1], rtol=1e-5, atol=0
        ).all(axis=0)
        lane_inputs[:, active_lanes + 1] = message
        active_lanes = (
            active_lanes[changed & (active_lanes + 1 < len(padded_potentials))] + 1
        )
    return messages.reshape(-1, num_labels)[:num_steps]
