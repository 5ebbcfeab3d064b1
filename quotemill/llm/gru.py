"""A gated recurrent language model with a class-factored softmax, as tasks train and apply it in NumPy.

The model predicts a token's class and then its place in the class, which takes about the square root of the
work of one softmax. Token ids are sorted by class, and token 0 both starts and ends a document.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np

from quotemill.llm.batches import lengths_to_offsets, offsets_to_run_ids, run_indices

Arrays = dict[str, np.ndarray]

# States are turned into probabilities this many at a time, so that they stay in the processor's cache.
_SCORED_AT_ONCE = 8192

# Single precision holds the sum of the exponentials of any logits within this distance of zero.
_SAFE_LOGIT = 75


@dataclass
class Gru:
    """All ``weights`` lie in one vector. Class ``c`` holds the tokens from ``bounds[c]`` up to ``bounds[c + 1]``."""

    bounds: np.ndarray
    hidden: int
    weights: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, classes: int, hidden: int, seed: int = 0
    ) -> "Gru":
        """An untrained model that predicts the tokens' frequencies. Frequent tokens get small classes."""
        mass = np.cumsum(np.sqrt(counts))
        cuts = np.searchsorted(mass, mass[-1] * np.arange(classes) / classes)
        model = cls(np.unique([*cuts, len(counts)]), hidden, np.empty(0))
        model.weights = np.zeros(
            sum(map(np.prod, model._shapes().values())), np.float32
        )
        own = model.named(model.weights)
        random = np.random.default_rng(seed)
        for name, scale in (
            ("embedding", 0.1),
            ("input", hidden**-0.5),
            ("recurrent", 0.5 * hidden**-0.5),
        ):
            own[name][:] = random.normal(0, scale, own[name].shape)
        own["gate_bias"][0] = -1
        totals = np.add.reduceat(counts, model.bounds[:-1])
        own["class_bias"][:, 0] = np.log(totals / totals.sum())
        own["token_bias"][:, 0] = np.log(
            counts / totals[offsets_to_run_ids(model.bounds)]
        )
        return model

    def named(self, vector: np.ndarray) -> Arrays:
        """Views of a vector of weights or gradients. The three gates are update, reset and candidate."""
        shapes = self._shapes()
        parts = (
            vector[start:stop]
            for start, stop in pairwise(
                accumulate(map(math.prod, shapes.values()), initial=0)
            )
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts, strict=True)
        }

    def log_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The natural log probability of each whole document; the state is carried from its first token to its last.

        All documents advance together, longest first, and leave the batch as they end.
        """
        own = self.named(self.weights)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        drives, recurrent = self._gate_weights(own)
        state = np.zeros((len(order), self.hidden), self.weights.dtype)
        totals = np.zeros(len(order))
        windows = np.flatnonzero(
            np.diff(lengths_to_offsets(running)[:-1] // _SCORED_AT_ONCE, prepend=-1)
        )
        for start, stop in pairwise([*windows, len(running)]):
            steps = lengths_to_offsets(running[start:stop])
            docs = order[run_indices(0, running[start:stop])]
            places = start + offsets_to_run_ids(steps)
            at = offsets[docs] + places
            gates = drives.take(np.where(places > 0, tokens[at - 1], 0), axis=1)
            states = np.empty((len(at), self.hidden), state.dtype)
            for low, high in pairwise(steps.tolist()):
                _forward_step(
                    recurrent, gates[:, low:high], state[: high - low], states[low:high]
                )
                state = states[low:high]
            totals += np.bincount(
                docs, self._predict(own, states, tokens[at]), len(order)
            )
        return totals

    def train(
        self, tokens: np.ndarray, optimizer: "Adam", lanes: int, window: int
    ) -> None:
        """One pass over chained documents, cut into parallel lanes. State crosses windows, but gradients do not."""
        lanes = min(lanes, -(-len(tokens) // window))
        steps = -(-len(tokens) // lanes)
        # The last lane is completed from the start of the chain.
        inputs, targets = (
            np.resize(side, (lanes, steps)).T for side in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((lanes, self.hidden), self.weights.dtype)
        for start in range(0, steps, window):
            _, gradient, state = self.backpropagate(
                inputs[start:][:window], targets[start:][:window], state
            )
            optimizer.step(self.weights, gradient)

    def backpropagate(self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray):
        """The mean loss over a window of steps by lanes, its gradient, and the state after it."""
        own = self.named(self.weights)
        gradient = np.zeros_like(self.weights)
        grads, (steps, lanes), flat = (
            self.named(gradient),
            inputs.shape,
            (-1, self.hidden),
        )
        embedded = own["embedding"].take(inputs.ravel(), axis=0)
        drives, recurrent = self._gate_weights(own)
        gates = drives.take(inputs, axis=1)
        before, after, echoes = np.empty((3, steps, lanes, self.hidden), state.dtype)
        fresh = [starting.nonzero()[0] for starting in inputs == 0]
        for step in range(steps):
            before[step] = state
            before[step, fresh[step]] = 0
            echoes[step] = _forward_step(
                recurrent, gates[:, step], before[step], after[step]
            )
            state = after[step]

        pulls = np.empty_like(after)
        loss = -self._predict(
            own, after.reshape(flat), targets.ravel(), grads, pulls.reshape(flat)
        ).mean()

        # How each gate's input moves the next state; the loop scales these by the loss's gradient at that state.
        update, reset, candidate = gates
        by_candidate = update * (1 - candidate * candidate)
        kept = 1 - update
        by_echo = by_candidate * reset
        by_state = np.stack(
            [(after - before) * kept, by_echo * echoes * (1 - reset), by_echo]
        )
        backwards = np.ascontiguousarray(own["recurrent"].transpose(0, 2, 1))
        carried = 0
        for step in reversed(range(steps)):
            pulls[step] += carried
            by_state[:, step] *= pulls[step]
            carried = (by_state[:, step] @ backwards).sum(axis=0) + pulls[step] * kept[
                step
            ]
            carried[fresh[step]] = 0

        by_gate = by_state.reshape(3, *flat)
        grads["recurrent"][:] = before.reshape(flat).T @ by_gate
        by_gate[2] = (by_candidate * pulls).reshape(flat)
        grads["input"][:] = embedded.T @ by_gate
        grads["gate_bias"][:] = np.ones((1, inputs.size), state.dtype) @ by_gate
        by_embedding = (own["input"] @ by_gate.transpose(0, 2, 1)).sum(axis=0)
        tokens = inputs.ravel().astype(np.intp)
        grads["embedding"].T[:] = [
            np.bincount(tokens, row, self.bounds[-1]) for row in by_embedding
        ]
        return loss, gradient / inputs.size, state

    def _predict(
        self, own: Arrays, states, targets, grads: Arrays | None = None, pulls=None
    ) -> np.ndarray:
        """The log probability of each target. Given ``grads``, also fill in those of the outputs and the states."""
        order = np.argsort(classes := self._token_classes.take(targets), kind="stable")
        states = states.take(order, axis=0)
        targets = targets[order]
        classes = classes[order].astype(np.intp)
        edges = np.searchsorted(classes, np.arange(len(self.bounds)))
        places = np.arange(len(order))
        # Each softmax has a matrix of options by rows. These are the targets' cells in those matrices.
        cells = {
            "class": classes * len(order) + places,
            "token": (targets - self.bounds[classes]) * np.diff(edges)[classes]
            + places
            - edges[classes],
        }
        choices = [("class", slice(None), slice(None))]
        for options, (low, high) in zip(
            pairwise(self.bounds.tolist()), pairwise(edges.tolist()), strict=True
        ):
            if low < high:
                choices.append(("token", slice(*options), slice(low, high)))

        # States lie between -1 and 1, so the weights bound the logits.
        reach = max(
            (np.abs(own[layer]).sum(axis=1) + np.abs(own[f"{layer}_bias"][:, 0])).max()
            for layer in cells
        )
        ones = np.ones(max(len(order), self.bounds[-1]), states.dtype)
        logs = np.zeros(len(order), states.dtype)
        pulled = np.zeros_like(states)
        for layer, options, rows in choices:
            weights = own[layer][options]
            given = states[rows]
            picked = cells[layer][rows]
            logits = weights.dot(given.T)
            logits += own[f"{layer}_bias"][options]
            if reach > _SAFE_LOGIT:
                logits -= logits.max(axis=0)
            chosen = logits.take(picked)
            total = ones[: len(weights)].dot(np.exp(logits, out=logits))
            logs[rows] += chosen - np.log(total)
            if grads is not None:
                logits /= total
                logits.ravel()[picked] -= 1
                logits.dot(given, out=grads[layer][options])
                logits.dot(ones[: len(given)], out=grads[f"{layer}_bias"][options, 0])
                pulled[rows] += logits.T.dot(weights)

        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        if grads is not None:
            pulls[:] = pulled.take(back, axis=0)
        return logs[back]

    @cached_property
    def _token_classes(self) -> np.ndarray:
        return offsets_to_run_ids(self.bounds).astype(np.uint16)

    def _gate_weights(self, own: Arrays) -> tuple[np.ndarray, np.ndarray]:
        """Each token's drive on the gates, and the recurrent weights, halved where a sigmoid follows."""
        scales = np.array([0.5, 0.5, 1], self.weights.dtype)[:, None, None]
        return (
            own["embedding"] @ (own["input"] * scales) + own["gate_bias"] * scales,
            own["recurrent"] * scales,
        )

    def _shapes(self) -> dict[str, tuple[int, ...]]:
        tokens = int(self.bounds[-1])
        classes = len(self.bounds) - 1
        hidden = self.hidden
        return {
            "embedding": (tokens, hidden),
            "input": (3, hidden, hidden),
            "recurrent": (3, hidden, hidden),
            "gate_bias": (3, 1, hidden),
            "class": (classes, hidden),
            "class_bias": (classes, 1),
            "token": (tokens, hidden),
            "token_bias": (tokens, 1),
        }


class Adam:
    """The optimizer of Kingma and Ba (2015). Its ``rate`` has halved after ``patience`` steps, and falls on slowly."""

    def __init__(self, rate: float, patience: int = 300) -> None:
        self._rate, self._patience = rate, patience
        self._steps = self._mean = self._square = 0

    def step(self, weights: np.ndarray, gradient: np.ndarray) -> None:
        gradient = gradient / max(1, float(np.linalg.norm(gradient)))
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient * gradient
        rate = self._rate / (1 + 3 * self._steps / self._patience) ** 0.5
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        weights -= rate * self._mean / (np.sqrt(self._square) + 1e-6)


def _forward_step(
    recurrent: np.ndarray, gates: np.ndarray, state: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """One step: turn the inputs in ``gates`` into activations, and write the next state to ``out``.

    Returns the state's share of the candidate before the reset gate, which the backward pass needs.
    """
    echo = state @ recurrent
    switches, candidate = gates[:2], gates[2]
    # The sigmoid of x is (1 + tanh(x / 2)) / 2.
    switches += echo[:2]
    np.tanh(switches, out=switches)
    switches *= 0.5
    switches += 0.5
    candidate += switches[1] * echo[2]
    np.subtract(np.tanh(candidate, out=candidate), state, out=out)
    out *= switches[0]
    out += state
    return echo[2]
