"""Languages of texts, from a bidirectional gated recurrent network over their bytes.

The network reads each word, with the spaces around it, once from the left and once
from the right, and gives every byte a probability for each language. A text's
probabilities pool those of all its positions. A word's labels depend on nothing
else, so a task runs the network once for each distinct word.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishpatch.llm.texts import map_texts

TRAINING_ROWS, TRAINING_WORDS = 4_000, 40
HIDDEN, WINDOW = 16, 24
STEPS, BATCH, STEP = 700, 256, 0.01
CACHED = 400_000
_WORD = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> list[str]:
    return _WORD.findall(text or "")


def padded_bytes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of at most WINDOW bytes, and the word that each belongs to; 0 is padding."""
    rows, of = [], []
    for i, word in enumerate(words):
        shown = f" {word} ".encode()
        for start in range(0, len(shown), WINDOW):
            rows.append(shown[start:start + WINDOW].ljust(WINDOW, b"\0"))
            of.append(i)
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, WINDOW), np.array(of, np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Weights by name; the prefixes f and b stand for reading from the left and the right."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 7) -> Network:
        draw = np.random.default_rng(seed)
        shapes = {f"{d}{part}": shape for d in "fb" for part, shape in
                  (("in", (256, 3 * HIDDEN)), ("gates", (HIDDEN, 2 * HIDDEN)), ("new", (HIDDEN, HIDDEN)))}
        shapes |= {"out": (2 * HIDDEN, len(languages)), "bias": (1, len(languages))}
        return cls(languages, {k: (draw.standard_normal(s) * 0.25).astype(np.float32) for k, s in shapes.items()})

    def read(self, data: np.ndarray, d: str) -> list[tuple[np.ndarray, ...]]:
        """Per position: state before, update and reset gates, candidate, state after."""
        w, state, trace = self.weights, np.zeros((len(data), HIDDEN), np.float32), []
        for t in range(data.shape[1]) if d == "f" else reversed(range(data.shape[1])):
            given = w[d + "in"][data[:, t]]
            gates = sigmoid(given[:, :2 * HIDDEN] + state @ w[d + "gates"])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN:] + (reset * state) @ w[d + "new"])
            after = np.where(data[:, t, None] > 0, state + update * (new - state), state)
            trace.append((state, update, reset, new, after))
            state = after
        return trace if d == "f" else trace[::-1]

    def label(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Log-probabilities of the languages at each position, the states, and the traces."""
        traces = [self.read(data, d) for d in "fb"]
        states = np.concatenate([np.stack([x[4] for x in trace], 1) for trace in traces], 2)
        scores = states @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(2, keepdims=True)), states, traces

    def slopes(self, data: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean loss over positions, by backpropagation through time."""
        logs, states, traces = self.label(data)
        w, out = self.weights, {k: np.zeros_like(v) for k, v in self.weights.items()}
        error = np.exp(logs)
        error[np.arange(len(data)), :, target] -= 1
        error *= (data > 0)[:, :, None] / max(1, (data > 0).sum())
        out["out"] = np.einsum("nth,ntl->hl", states, error)
        out["bias"] = error.sum((0, 1))[None]
        back = error @ w["out"].T
        for d, trace, part in (("f", traces[0], slice(0, HIDDEN)), ("b", traces[1], slice(HIDDEN, None))):
            carried = np.zeros((len(data), HIDDEN), np.float32)
            for t in reversed(range(data.shape[1])) if d == "f" else range(data.shape[1]):
                state, update, reset, new, _ = trace[t]
                total = carried + back[:, t, part]
                live = total * (data[:, t, None] > 0)
                to_new = live * update * (1 - new**2)
                through = to_new @ w[d + "new"].T
                to_gates = np.concatenate([live * (new - state) * update * (1 - update),
                                           through * state * reset * (1 - reset)], 1)
                np.add.at(out[d + "in"], data[:, t], np.concatenate([to_gates, to_new], 1))
                out[d + "gates"] += state.T @ to_gates
                out[d + "new"] += (reset * state).T @ to_new
                carried = total - live * update + through * reset + to_gates @ w[d + "gates"].T
        return out


def fit_network(words: list[str], languages: list[str]) -> Network:
    """Train on words and the language of the text that each comes from."""
    known = sorted({*languages})
    network = Network.fresh(known)
    data, of = padded_bytes(words)
    target = np.array([known.index(x) for x in languages])[of]
    draw = np.random.default_rng(11)
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    spread = {k: np.zeros_like(v) for k, v in network.weights.items()}
    for step in range(1, STEPS + 1):
        rows = draw.integers(0, len(data), BATCH)
        used = data[rows]
        used = used[:, :max(1, int((used > 0).sum(1).max()))]
        for k, slope in network.slopes(used, target[rows]).items():
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            spread[k] = 0.99 * spread[k] + 0.01 * slope**2
            rate = STEP * min(1, 2 * (1 - step / STEPS)) / (1 - 0.9**step)
            network.weights[k] -= rate * mean[k] / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-7)
    return network


def train_languages(docs: DataFrame, allowed: Column, rows: int = TRAINING_ROWS) -> Network | None:
    """Fit on words of at most `rows` allowed documents with a language, drawn by a hash of the id.

    Up to TRAINING_WORDS words, spread over the whole text, stand for a document. None if
    no document has a language and a letter.
    """
    chosen = (docs.where(allowed & F.col("lang").isNotNull()).select("doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.where(F.col("lang").isNotNull()).join(F.broadcast(chosen.distinct()), "doc_id")

    def make():
        def sample(text):
            words = letter_words(text)
            return words[::max(1, -(-len(words) // TRAINING_WORDS))]

        return lambda texts: [[sample(t) for t in texts]]

    found = map_texts(texts, "words array<string>", make, ("doc_id", "lang")).toArrow().to_pylist()
    found.sort(key=lambda r: (r["doc_id"], r["lang"], r["words"]))
    pairs = [(word, r["lang"]) for r in found for word in r["words"]]
    return fit_network(*map(list, zip(*pairs))) if pairs else None


class WordLabels(dict):
    """Row of each word in a table of summed log-probabilities and positions."""

    def __init__(self, network: Network):
        self.network = network
        self.table = np.zeros((0, len(network.languages) + 1), np.float32)

    def learn(self, words: set[str]) -> None:
        if len(self) > CACHED:
            self.clear()
            self.table = self.table[:0]
        new = [*(words - self.keys())]
        added = np.zeros((len(new), self.table.shape[1]), np.float32)
        data, of = padded_bytes(new)
        order = np.argsort((data > 0).sum(1), kind="stable")
        for rows in np.array_split(order, len(order) // 4096 + 1):
            if len(rows):
                used = data[rows][:, :int((data[rows] > 0).sum(1).max())]
                live = (used > 0)[:, :, None]
                sums = np.concatenate([(self.network.label(used)[0] * live).sum(1), live.sum(1)], 1)
                np.add.at(added, of[rows], sums)
        added[[not any(map(str.isalpha, word)) for word in new]] = 0
        self.update(zip(new, range(len(self), len(self) + len(new))))
        self.table = np.concatenate([self.table, added])


def predict_languages(docs: DataFrame, network: Network | None) -> DataFrame:
    """Per document: doc_id, lang_pred string, score double (the language's probability).

    A text that is null or has no letter, and any text without a network, gets `und`
    and score 0. Rows are independent: repeated rows repeat, an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def make():
        labels = shared.value and WordLabels(shared.value)

        def apply(texts):
            words = [letter_words(t) for t in texts]
            if labels is None:
                return [["und"] * len(texts), [0.0] * len(texts)]
            labels.learn({w for ws in words for w in ws})
            names, scores = [], []
            for counts in map(Counter, words):
                rows = np.fromiter(map(labels.__getitem__, counts), np.int64, len(counts))
                times = np.fromiter(counts.values(), np.float64, len(counts))
                *sums, positions = times @ labels.table[rows]
                chances = np.exp(np.array(sums) / max(1, positions))
                best = int(chances.argmax())
                names.append(labels.network.languages[best] if positions else "und")
                scores.append(float(chances[best] / chances.sum()) if positions else 0.0)
            return names, scores

        return apply

    return map_texts(docs, "lang_pred string, score double", make)
