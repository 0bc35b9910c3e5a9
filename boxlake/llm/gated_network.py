"""A gated recurrent network over word numbers, with a class-factored softmax, in NumPy.

Texts are dealt to lanes, which are read side by side, a window of steps at a
time. A lane's state is carried from window to window, so a word is scored after
everything before it in its text; only gradients stop at a window's start.

Words are numbered from the most frequent one. They form classes of about equal
weight, and a word's probability is that of its class times that within the
class. All words without a number of their own share the last class.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

LANES = 192
STEPS = 24
HIDDEN = 24


@dataclass
class Lanes:
    """Where each lane's words stand in ``order``, the longest lane first."""
    order: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def deal(counts: np.ndarray, most: int = LANES) -> Lanes:
    """Deal texts of one or more words each to lanes of similar length, a text at a time."""
    first = np.cumsum(counts) - counts
    lanes = [(0, i, []) for i in range(min(most, len(counts)))]
    for text in np.argsort(-counts, kind="stable").tolist():
        size, i, texts = lanes[0]
        texts.append(text)
        heapq.heapreplace(lanes, (size + int(counts[text]), i, texts))
    lanes.sort(reverse=True)
    sizes = np.array([size for size, _, _ in lanes])
    texts = np.array([t for _, _, own in lanes for t in sorted(own)])  # not by length, for the sake of learning
    n = counts[texts]
    order = np.arange(n.sum()) + np.repeat(first[texts] - (np.cumsum(n) - n), n)
    return Lanes(order, np.cumsum(sizes) - sizes, np.cumsum(sizes))


class Network:
    """Parameters of the network, which reads ``len(weights)`` words and one number for all others."""

    def __init__(self, weights: np.ndarray, others: float, hidden: int = HIDDEN):
        """``weights``: the words' frequencies, falling; ``others``: that of all other words together."""
        words = len(weights)
        mass = np.cumsum(np.sqrt(weights))
        classes = max(1, round(words ** 0.5))
        self.bounds = np.unique(np.append(np.searchsorted(mass, mass[-1] * np.arange(classes) / classes), words))
        self.classes = np.append(np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds)), len(self.bounds) - 1)
        self.hidden = hidden
        draw = np.random.default_rng(11)
        total = np.add.reduceat(weights, self.bounds[:-1])
        self.parts = {
            "read": draw.normal(0, 0.1, (words + 1, 3 * hidden)),
            "carry": draw.normal(0, hidden ** -0.5, (hidden, 3 * hidden)),
            "class": np.zeros((hidden, len(total) + 1)),
            "class_bias": np.log(np.append(total, max(others, 1e-9)) / (total.sum() + others)),
            "word": np.zeros((words, hidden)),
            "word_bias": np.log(weights / total[self.classes[:-1]])}
        self.parts = {k: v.astype(np.float32) for k, v in self.parts.items()}

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.parts.values()])

    def load(self, flat: np.ndarray) -> None:
        at = 0
        for k, v in self.parts.items():
            self.parts[k] = flat[at:at + v.size].reshape(v.shape).astype(np.float32)
            at += v.size

    def windows(self, words: np.ndarray, opens: np.ndarray, lanes: Lanes, steps: int = STEPS):
        """Run through all lanes; yields each window's places, inputs, mask and what the steps computed.

        ``words`` are the word numbers of all texts and ``opens`` marks each
        text's first one. That is predicted from an empty state and the end
        sign, which is the last word of every text.
        """
        size = self.hidden
        state = np.zeros((len(lanes.begin), size), np.float32)
        for low in range(0, int((lanes.end - lanes.begin).max(initial=0)), steps):
            live = int(np.count_nonzero(lanes.begin + low < lanes.end))
            state = state[:live]
            at = lanes.begin[:live] + low + np.arange(steps)[:, None]
            real = at < lanes.end[:live]
            place = lanes.order[np.where(real, at, 0)]
            fresh = opens[place]
            inputs = np.where(fresh, words[-1], words[place - 1])
            gates = self.parts["read"][inputs]
            past, update, reset, new, pull = (np.empty((steps, live, size), np.float32) for _ in range(5))
            after = np.empty((steps, live, size), np.float32)
            for t in range(steps):
                past[t] = state * ~fresh[t][:, None]
                carried = past[t] @ self.parts["carry"]
                both = 0.5 * np.tanh(0.5 * (gates[t, :, :2 * size] + carried[:, :2 * size])) + 0.5
                update[t], reset[t], pull[t] = both[:, :size], both[:, size:], carried[:, 2 * size:]
                new[t] = np.tanh(gates[t, :, 2 * size:] + reset[t] * pull[t])
                state = after[t] = new[t] + update[t] * (past[t] - new[t])
            yield place[real], inputs, real, fresh, past, update, reset, new, pull, after

    def outputs(self, states: np.ndarray, words: np.ndarray, learn: bool = False):
        """Natural log probability of each word after its state; with ``learn`` also all gradients of their sum."""
        own = self.classes[words]
        scores = states @ self.parts["class"] + self.parts["class_bias"]
        scores -= scores.max(1, keepdims=True)
        chances = np.exp(scores)
        total = chances.sum(1, keepdims=True)
        found = scores[np.arange(len(own)), own] - np.log(total[:, 0])
        if learn:
            chances /= -total
            chances[np.arange(len(own)), own] += 1
            slopes, back = {"class": states.T @ chances, "class_bias": chances.sum(0)}, chances @ self.parts["class"].T
            rows = []
        order = np.argsort(own, kind="stable")
        edges = np.searchsorted(own[order], np.arange(len(self.bounds)))
        for k in np.flatnonzero((np.diff(edges) > 0) & (np.diff(self.bounds) > 1)):
            at, low, high = order[edges[k]:edges[k + 1]], self.bounds[k], self.bounds[k + 1]
            table = self.parts["word"][low:high]
            scores = states[at] @ table.T + self.parts["word_bias"][low:high]
            scores -= scores.max(1, keepdims=True)
            chances = np.exp(scores)
            total = chances.sum(1, keepdims=True)
            mine = (np.arange(len(at)), words[at] - low)
            found[at] += scores[mine] - np.log(total[:, 0])
            if learn:
                chances /= -total
                chances[mine] += 1
                back[at] += chances @ table
                rows.append((slice(low, high), chances.T @ states[at], chances.sum(0)))
        return (found, slopes, back, rows) if learn else found

    def score(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Natural log probability of every word, given all words before it in its text."""
        out, opens = np.zeros(len(words)), np.zeros(len(words), bool)
        opens[np.cumsum(counts) - counts] = True
        for place, _, real, *_, after in self.windows(words, opens, deal(counts)):
            out[place] = self.outputs(after[real], words[place])
        return out


class Trainer:
    """Truncated backpropagation; Adam sets the size of each step."""

    def __init__(self, network: Network, rate: float = 0.004):
        self.network, self.rate, self.step = network, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in network.parts.items()}
        self.square = {k: np.zeros_like(v) for k, v in network.parts.items()}

    def _climb(self, slopes: dict[str, np.ndarray]) -> None:
        self.step += 1
        rate = np.float32(self.rate * (1 - 0.99 ** self.step) ** 0.5 / (1 - 0.9 ** self.step))
        for name, slope in slopes.items():
            mean, square = self.mean[name], self.square[name]
            mean += np.float32(0.1) * (slope - mean)
            square += np.float32(0.01) * (slope * slope - square)
            self.network.parts[name] += rate * mean / (np.sqrt(square) + np.float32(1e-6))

    def learn(self, words: np.ndarray, counts: np.ndarray, lanes: int = LANES) -> None:
        """One pass over texts given by their word numbers."""
        net, size = self.network, self.network.hidden
        opens = np.zeros(len(words), bool)
        opens[np.cumsum(counts) - counts] = True
        for place, inputs, real, fresh, past, update, reset, new, pull, after in net.windows(
                words, opens, deal(counts, lanes)):
            share = np.float32(1 / len(place))
            _, slopes, back, rows = net.outputs(after[real], words[place], True)
            above = np.zeros(after.shape, np.float32)
            above[real] = back
            gates = np.empty((*real.shape, 3 * size), np.float32)
            carried = np.empty_like(gates)
            down = np.zeros(after.shape[1:], np.float32)
            for t in range(len(real) - 1, -1, -1):
                down = down + above[t]
                inner = down * (1 - update[t]) * (1 - new[t] ** 2)
                gates[t, :, :size] = down * (past[t] - new[t]) * update[t] * (1 - update[t])
                gates[t, :, size:2 * size] = inner * pull[t] * reset[t] * (1 - reset[t])
                gates[t, :, 2 * size:] = inner
                carried[t, :, :2 * size], carried[t, :, 2 * size:] = gates[t, :, :2 * size], inner * reset[t]
                down = (down * update[t] + carried[t] @ net.parts["carry"].T) * ~fresh[t][:, None]
            slopes["carry"] = past.reshape(-1, size).T @ carried.reshape(-1, 3 * size)
            slopes |= {k: np.zeros_like(net.parts[k]) for k in ("word", "word_bias", "read")}
            for at, slope, bias in rows:
                slopes["word"][at], slopes["word_bias"][at] = slope, bias
            read = inputs[real]
            order = np.argsort(read, kind="stable")
            seen, first = np.unique(read[order], return_index=True)
            slopes["read"][seen] = np.add.reduceat(gates[real][order], first, axis=0)
            self._climb({name: slope * share for name, slope in slopes.items()})
