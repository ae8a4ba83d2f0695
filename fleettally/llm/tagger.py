"""A BiLSTM-CRF model for tagging spans in symbol sequences.

Tags use the BIO scheme: 0 is outside any span, 2k + 1 begins a span of kind k, and 2k + 2
continues it. Batches are time-major, with one row per time step and one column per sequence.
"""

from collections.abc import Iterator

import numpy as np

_FORBIDDEN_SCORE = -1e4
_MAX_GRADIENT_NORM = 5.0
_MEAN_DECAY, _SQUARE_DECAY = 0.8, 0.99


class Tagger:
    """BiLSTM tagger with a linear-chain CRF. LSTM weights stack both directions on axis 0."""

    def __init__(
        self, n_symbols: int, n_kinds: int, hidden: int = 24, seed: int = 0
    ) -> None:
        rng = np.random.default_rng(seed)
        n_tags = 2 * n_kinds + 1
        weights = {
            "symbols": rng.normal(0, 0.3, (2, n_symbols, 4 * hidden)),
            "recurrent": rng.normal(0, 0.5 / np.sqrt(hidden), (2, hidden, 4 * hidden)),
            "output": rng.normal(0, 0.1, (2 * hidden, n_tags)),
            "bias": np.zeros(n_tags),
            "transitions": np.zeros((n_tags, n_tags)),
        }
        # Initialize the forget gate bias to 1 so that gradients propagate across a whole span.
        weights["symbols"][..., hidden : 2 * hidden] += 1
        self.weights = {
            name: value.astype(np.float32) for name, value in weights.items()
        }
        from_tag, to_tag = np.indices((n_tags, n_tags))
        self._allowed = (
            (to_tag % 2 == 1) | (to_tag == 0) | ((from_tag + 1) // 2 == to_tag // 2)
        )

    def fit(
        self,
        symbols: np.ndarray,
        tags: np.ndarray,
        steps: int,
        batch_size: int = 16,
        lr: float = 0.03,
    ) -> None:
        """Maximize the tag likelihood with Adam, decaying the learning rate in the second half."""
        batches = np.resize(
            np.random.default_rng(0).permutation(symbols.shape[1]), (steps, batch_size)
        )
        exp_avg = {name: np.zeros_like(value) for name, value in self.weights.items()}
        exp_avg_sq = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        for step, indices in enumerate(batches, start=1):
            _, gradients = self.loss_and_gradients(
                symbols[:, indices], tags[:, indices]
            )
            norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients.values()))
            bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
            step_size = lr * bias_correction * min(1, 2 * (steps + 1 - step) / steps)
            for name, gradient in gradients.items():
                gradient = gradient / max(norm / _MAX_GRADIENT_NORM, 1)
                exp_avg[name] += (1 - _MEAN_DECAY) * (gradient - exp_avg[name])
                exp_avg_sq[name] += (1 - _SQUARE_DECAY) * (
                    gradient**2 - exp_avg_sq[name]
                )
                self.weights[name] -= (
                    step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-6)
                )

    def spans(self, symbols: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (sequence index, kind, start, end, mean tag probability) per predicted span."""
        scores = self._scores(self._run(symbols)[0])[1]
        tags = self.best_tags(scores)
        tag_probs = np.take_along_axis(
            self._marginals(scores)[0], tags[..., None], axis=2
        )[..., 0]
        continues_span = np.pad((tags[1:] > 0) & (tags[1:] % 2 == 0), ((1, 1), (0, 0)))
        sequences, starts = np.nonzero(((tags > 0) & ~continues_span[:-1]).T)
        ends = np.nonzero(((tags > 0) & ~continues_span[1:]).T)[1] + 1
        for sequence, start, end in zip(
            sequences.tolist(), starts.tolist(), ends.tolist()
        ):
            kind = int(tags[start, sequence] - 1) // 2
            yield sequence, kind, start, end, float(
                tag_probs[start:end, sequence].mean()
            )

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """Return the most likely tags for each sequence using Viterbi decoding."""
        incoming = self._transitions().T
        best_scores = scores[0]
        backpointers = np.zeros(scores.shape, np.intp)
        for step in range(1, len(scores)):
            path_scores = best_scores[:, None, :] + incoming
            backpointers[step] = path_scores.argmax(axis=2)
            best_scores = (
                np.take_along_axis(path_scores, backpointers[step][..., None], axis=2)[
                    ..., 0
                ]
                + scores[step]
            )
        tags = np.zeros(scores.shape[:2], np.intp)
        tags[-1] = best_scores.argmax(axis=1)
        for step in range(len(scores) - 1, 0, -1):
            tags[step - 1] = backpointers[step, np.arange(tags.shape[1]), tags[step]]
        return tags

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the mean negative log-likelihood per sequence and its gradient for each weight."""
        states, cells, gates = self._run(symbols)
        features, scores = self._scores(states)
        marginals, expected_transitions, log_partition = self._marginals(scores)
        batch_size, n_tags = scores.shape[1:]
        targets = np.eye(n_tags, dtype=scores.dtype)[tags]
        observed_transitions = np.tensordot(targets[:-1], targets[1:], ((0, 1), (0, 1)))
        loss = (
            log_partition
            - (targets * scores).sum()
            - (observed_transitions * self._transitions()).sum()
        )

        grad_scores = (marginals - targets) / batch_size
        grad_fwd, grad_bwd = np.split(grad_scores @ self.weights["output"].T, 2, axis=2)
        grad_gates = self._back_through_time(
            np.stack([grad_fwd, grad_bwd[::-1]], 1), cells, gates
        )
        one_hot_symbols = np.eye(self.weights["symbols"].shape[1], dtype=scores.dtype)[
            _stack_bidirectional(symbols)
        ]
        return float(loss) / batch_size, {
            "symbols": _sum_outer_products(one_hot_symbols, grad_gates),
            "recurrent": _sum_outer_products(states[:-1], grad_gates),
            "output": np.tensordot(features, grad_scores, ((0, 1), (0, 1))),
            "bias": grad_scores.sum(axis=(0, 1)),
            "transitions": (expected_transitions - observed_transitions) / batch_size,
        }

    def _transitions(self) -> np.ndarray:
        return np.where(self._allowed, self.weights["transitions"], _FORBIDDEN_SCORE)

    def _run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the LSTM forward pass.

        Returns the hidden and cell states, including the zero initial state, and the activations
        of the three gates and the cell candidate at each step.
        """
        recurrent = self.weights["recurrent"]
        hidden = recurrent.shape[1]
        gates = self.weights["symbols"][
            np.arange(2)[:, None], _stack_bidirectional(symbols)
        ]
        states = np.zeros((len(symbols) + 1, 2, symbols.shape[1], hidden), gates.dtype)
        cells = np.zeros_like(states)
        # A sigmoid is a tanh rescaled to (0, 1), so one call computes all four activations.
        scale = np.repeat(np.array([0.5, 0.5, 0.5, 1], gates.dtype), hidden)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=3)
        for step, step_gates in enumerate(gates):
            step_gates += states[step] @ recurrent
            np.tanh(step_gates, out=step_gates)
            step_gates *= scale
            step_gates += 1 - scale
            cells[step + 1] = (
                forget_gate[step] * cells[step] + input_gate[step] * candidate[step]
            )
            states[step + 1] = output_gate[step] * np.tanh(cells[step + 1])
        return states, cells, gates

    def _scores(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=2)
        return features, features @ self.weights["output"] + self.weights["bias"]

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Run the forward-backward algorithm on a batch.

        Returns the tag marginals, expected transition counts and summed log partition function.
        """
        transitions = np.exp(self._transitions(), dtype=float)
        emissions = np.exp(scores, dtype=float)
        alpha = emissions.copy()
        beta = np.ones_like(emissions)
        normalizers = np.empty((*emissions.shape[:2], 1))
        for step in range(len(emissions)):
            if step:
                alpha[step] *= alpha[step - 1] @ transitions
            normalizers[step] = alpha[step].sum(axis=1, keepdims=True)
            alpha[step] /= normalizers[step]
        emissions /= normalizers
        for step in range(len(emissions) - 1, 0, -1):
            beta[step - 1] = (emissions[step] * beta[step]) @ transitions.T
        expected_transitions = transitions * np.tensordot(
            alpha[:-1], emissions[1:] * beta[1:], ((0, 1), (0, 1))
        )
        return (
            (alpha * beta).astype(scores.dtype),
            expected_transitions,
            np.log(normalizers).sum(),
        )

    def _back_through_time(
        self, grad_states: np.ndarray, cells: np.ndarray, gates: np.ndarray
    ) -> np.ndarray:
        """Backpropagate hidden state gradients through time to the gate pre-activations."""
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=3)
        tanh_cells = np.tanh(cells[1:])
        dh_dc = output_gate * (1 - tanh_cells**2)
        local_grads = [
            candidate * 2 * input_gate * (1 - input_gate),
            cells[:-1] * 2 * forget_gate * (1 - forget_gate),
            tanh_cells * 2 * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
        grad_gates = np.concatenate(local_grads, axis=3)
        recurrent_t = self.weights["recurrent"].transpose(0, 2, 1).copy()
        grad_h = np.zeros_like(cells[0])
        grad_c = np.zeros_like(cells[0])
        for step in reversed(range(len(gates))):
            grad_h += grad_states[step]
            grad_c += grad_h * dh_dc[step]
            grad_gates[step] *= np.concatenate([grad_c, grad_c, grad_h, grad_c], axis=2)
            grad_h = grad_gates[step] @ recurrent_t
            grad_c = grad_c * forget_gate[step]
        return grad_gates


def _stack_bidirectional(symbols: np.ndarray) -> np.ndarray:
    return np.stack([symbols, symbols[::-1]], axis=1)


def _sum_outer_products(inputs: np.ndarray, gradients: np.ndarray) -> np.ndarray:
    """Sum the outer products over all time steps and sequences, separately for each direction."""
    axes = ((0, 1), (0, 1))
    return np.stack(
        [
            np.tensordot(inputs[:, direction], gradients[:, direction], axes)
            for direction in range(2)
        ]
    )
