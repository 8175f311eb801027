"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Arrays hold features first and windows last, so that every step of the recurrence
works on contiguous rows.  The first label means "outside of any span".
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 6
MARKS = 5  # numbers that describe a character
CODES = 129  # ASCII characters, and one code for all others
WINDOW, OVERLAP = 768, 64  # characters
BATCH = 512  # windows that are read side by side


def codes_of(text: str) -> np.ndarray:
    """One small code per character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.minimum(points, CODES - 1).astype(np.uint8)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


@dataclass
class Tagger:
    """Weights: character table and gates for both directions, output layer and transitions."""

    table: np.ndarray  # 2 x marks x codes
    gates: np.ndarray  # 2 x 4 hidden x (marks + 1 + hidden)
    output: np.ndarray  # labels x 2 hidden
    bias: np.ndarray  # labels
    moves: np.ndarray  # from label x to label

    @classmethod
    def fresh(cls, labels: int, seed: int = 1) -> Tagger:
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.3).astype(np.float32)

        gates = draw(2, 4 * HIDDEN, MARKS + 1 + HIDDEN)
        gates[:, HIDDEN : 2 * HIDDEN, MARKS] += 1  # remember by default
        return cls(2 * draw(2, MARKS, CODES), gates, draw(labels, 2 * HIDDEN), draw(labels), draw(labels, labels))

    def weights(self) -> list[np.ndarray]:
        return [self.table, self.gates, self.output, self.bias, self.moves]

    def _read(self, way: int, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (steps x hidden x windows) for codes (steps x windows).

        Gates are worked out as tanh(x / 2) / 2 + 1 / 2, which equals the logistic function.
        """
        half = np.ones((4 * HIDDEN, 1), np.float32)
        half[: 3 * HIDDEN] = 0.5
        weights = self.gates[way] * half
        steps, width = codes.shape
        out = np.empty((steps, HIDDEN, width), np.float32)
        seen = np.zeros((MARKS + 1 + HIDDEN, width), np.float32)  # marks, a constant and the last state
        seen[MARKS] = 1
        cell = np.zeros((HIDDEN, width), np.float32)
        for t in range(steps):
            np.take(self.table[way], codes[t], axis=1, out=seen[:MARKS], mode="clip")
            gates = weights @ seen
            np.tanh(gates, out=gates)
            gates[: 3 * HIDDEN] *= 0.5
            gates[: 3 * HIDDEN] += 0.5
            before = cell
            cell = gates[HIDDEN : 2 * HIDDEN] * cell
            cell += gates[:HIDDEN] * gates[3 * HIDDEN :]
            bent = np.tanh(cell)
            if keep is not None:
                keep.append((gates, before, bent, seen.copy()))
            np.multiply(gates[2 * HIDDEN : 3 * HIDDEN], bent, out=out[t])
            seen[MARKS + 1 :] = out[t]
        return out

    def scores(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Label scores (steps x labels x windows); windows start at step 0, and each is also read from its own end."""
        steps = np.arange(len(codes))[:, None]
        back = np.clip(lengths - 1 - steps, 0, None)
        forward = np.matmul(self.output[:, :HIDDEN], self._read(0, codes))
        backward = np.matmul(self.output[:, HIDDEN:], self._read(1, np.take_along_axis(codes, back, 0)))
        return forward + np.take_along_axis(backward, back[:, None, :], 0) + self.bias[:, None]

    def _best_path(self, scores: np.ndarray) -> np.ndarray:
        """Most likely labels (steps x windows) under the transitions."""
        total, came = scores[0], []
        for now in scores[1:]:
            options = total[:, None] + self.moves[:, :, None]
            came.append(options.argmax(axis=0))
            total = options.max(axis=0) + now
        path = [total.argmax(axis=0)]
        for step in reversed(came):
            path.append(np.take_along_axis(step, path[-1][None], 0)[0])
        return np.array(path[::-1], dtype=np.uint8)

    def _may_leave(self, scores: np.ndarray) -> np.ndarray:
        """Whether some stretch of a window could score better than "outside" (never wrongly false).

        Each character of a stretch adds at most its best lead and the best move between
        labels; entering and leaving the stretch are counted once.
        """
        stay = self.moves[1:, 1:].max() - self.moves[0, 0]
        ends = max(0.0, self.moves[0, 1:].max() - self.moves[0, 0]) + self.moves[1:, 0].max()
        lead = scores[:, 1:].max(axis=1) - scores[:, 0] + stay
        run = best = lead[0]
        for now in lead[1:]:
            run = np.maximum(run, 0) + now
            best = np.maximum(best, run)
        return best - stay + ends > 0

    def labels(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Best labels of each window; every path ends outside, behind the last character."""
        scores = self.scores(codes, lengths)
        out = np.zeros(codes.shape, dtype=np.uint8)
        scores[:, 1:] -= np.float32(1e4) * (np.arange(len(codes))[:, None] >= lengths)[:, None]
        unclear = np.flatnonzero(self._may_leave(scores))
        if len(unclear):
            behind = np.full((1, scores.shape[1], len(unclear)), -1e4, np.float32)
            behind[:, 0] = 0
            out[:, unclear] = self._best_path(np.concatenate((scores[:, :, unclear], behind)))[:-1]
        return out

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss per window (negative log likelihood) and its gradients; all windows are full."""
        steps, width = codes.shape
        kept: list[list] = [[], []]
        states = [self._read(0, codes, kept[0]), self._read(1, codes[::-1], kept[1])[::-1]]
        both = np.concatenate(states, axis=1)
        scores = np.matmul(self.output, both) + self.bias[:, None]
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for now in scores[1:]:
            ahead.append(_logsumexp(ahead[-1][:, None] + self.moves[:, :, None], 0) + now)
        for now in scores[:0:-1]:
            behind.append(_logsumexp(self.moves[:, :, None] + (behind[-1] + now)[None], 1))
        behind = behind[::-1]
        whole = _logsumexp(ahead[-1], 0)
        places = np.arange(width)
        d_scores = np.exp(np.array(ahead) + np.array(behind) - whole)
        d_moves = np.zeros_like(self.moves)
        truth = scores[0][labels[0], places].sum()
        for t in range(steps):
            d_scores[t][labels[t], places] -= 1
            if t:
                pair = ahead[t - 1][:, None] + self.moves[:, :, None] + (scores[t] + behind[t])[None] - whole
                d_moves += np.exp(pair).sum(axis=2)
                np.add.at(d_moves, (labels[t - 1], labels[t]), -1)
                truth += scores[t][labels[t], places].sum() + self.moves[labels[t - 1], labels[t]].sum()
        d_output = np.einsum("tkb,thb->kh", d_scores, both)
        d_both = np.matmul(self.output.T, d_scores)
        d_table, d_weights = np.zeros_like(self.table), np.zeros_like(self.gates)
        for way in (0, 1):
            own = d_both[:, way * HIDDEN : (way + 1) * HIDDEN]
            read, own = (codes, own) if way == 0 else (codes[::-1], own[::-1])
            d_state = d_cell = np.zeros((HIDDEN, width), np.float32)
            for t in reversed(range(steps)):
                gates, before, bent, seen = kept[way][t]
                enter, hold, leave, new = np.split(gates, 4)
                d_state = d_state + own[t]
                d_cell = d_cell + d_state * leave * (1 - bent**2)
                d_gates = np.concatenate(
                    (
                        d_cell * new * enter * (1 - enter),
                        d_cell * before * hold * (1 - hold),
                        d_state * bent * leave * (1 - leave),
                        d_cell * enter * (1 - new**2),
                    )
                )
                d_weights[way] += d_gates @ seen.T
                d_seen = self.gates[way].T @ d_gates
                np.add.at(d_table[way].T, read[t], d_seen[:MARKS].T)
                d_state = d_seen[MARKS + 1 :]
                d_cell = d_cell * hold
        found = [d_table, d_weights, d_output, d_scores.sum(axis=(0, 2)), d_moves]
        return float(whole.sum() - truth) / width, [g / width for g in found]

    def fit(self, codes: np.ndarray, labels: np.ndarray, turns: int = 400, batch: int = 64, rate: float = 0.02, seed: int = 1) -> float:
        """Train on full windows (steps x windows) by Adam; return the last turns' mean loss."""
        rng = np.random.default_rng(seed)
        slopes = [np.zeros_like(w) for w in self.weights()]
        squares = [np.zeros_like(w) for w in self.weights()]
        losses = []
        for turn in range(1, turns + 1):
            drawn = rng.integers(0, codes.shape[1], batch)
            loss, found = self.gradients(codes[:, drawn], labels[:, drawn])
            losses.append(loss)
            size = np.sqrt(sum(float((g**2).sum()) for g in found))
            step = rate * min(1.0, 2 * (1 - turn / (turns + 1)))
            for weight, slope, square, g in zip(self.weights(), slopes, squares, found):
                g = g / max(1.0, size / 5)
                slope += 0.1 * (g - slope)
                square += 0.01 * (g**2 - square)
                weight -= (step * (slope / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-6)).astype(np.float32)
        return float(np.mean(losses[-20:]))


def label_texts(tagger: Tagger, texts: list[str]) -> list[np.ndarray]:
    """A label for each character of each text.

    Long texts are read in overlapping windows; in an overlap, each character is
    labelled by the window in whose inside it lies deeper.
    """
    coded = [codes_of(t) for t in texts]
    pieces = [(i, a) for i, c in enumerate(coded) for a in range(0, max(1, len(c) - OVERLAP), WINDOW - OVERLAP) if len(c)]
    sizes = np.array([min(WINDOW, len(coded[i]) - a) for i, a in pieces], dtype=np.int64)
    out = [np.zeros(len(c), dtype=np.uint8) for c in coded]
    order = np.argsort(sizes, kind="stable")
    for some in np.split(order, range(BATCH, len(order), BATCH)) if len(order) else []:
        lengths = sizes[some]
        codes = np.zeros((int(lengths.max()), len(some)), dtype=np.uint8)
        for k, p in enumerate(some):
            text, start = pieces[p]
            codes[: lengths[k], k] = coded[text][start : start + lengths[k]]
        labels = tagger.labels(codes, lengths)
        for k in np.flatnonzero(labels.any(axis=0)):
            text, start = pieces[some[k]]
            first = OVERLAP // 2 if start else 0
            last = lengths[k] if start + lengths[k] == len(out[text]) else WINDOW - OVERLAP // 2
            out[text][start + first : start + last] = labels[first:last, k]
    return out
