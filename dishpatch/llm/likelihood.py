"""Masked pseudo-likelihood of texts under a bidirectional window network.

The network predicts every token of a text from the three before it and the three after
it. It learns from every window of the corpus: each task improves it on those of its own
texts, a part in each round, and the results are averaged after every round. A token's chance is its share of the corpus times what its neighbours
add to that, scaled by the same sum over tokens drawn from the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishpatch.llm.bpe import codec
from dishpatch.llm.texts import map_texts

AROUND = (-3, -2, -1, 1, 2, 3)
WIDTH, DRAWN = 32, 255
ROUNDS, BATCH, STEP = 4, 1_024, 0.1
ROWS, BLOCK = 256, 1_024
WEIGHTS = "tokens binary, touched binary, embed binary, mix binary, out binary"
#: One vector per token, the layer over a window's vectors, and each token's output vector.
Weights = tuple[np.ndarray, np.ndarray, np.ndarray]


def encode_texts(docs: DataFrame, spec: str) -> DataFrame:
    """doc_id and ids array<int> of every text; none for a null one."""
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def make():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        coder = codec(shared.value)

        def apply(texts):
            encoded = coder.encode([text or "" for text in texts])
            offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
            return [pa.ListArray.from_arrays(offsets, np.fromiter(chain.from_iterable(encoded), np.int32, offsets[-1]))]

        return apply

    return map_texts(docs, "ids array<int>", make)


def count_tokens(tokens: DataFrame) -> np.ndarray:
    """How often each token occurs in all texts; as long as the highest id asks for."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(batch.column(0).flatten())
            counts, more = sorted((counts, more), key=len)
            more[:len(counts)] += counts
            counts = more
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], names=["token", "n"])

    found = (tokens.select("ids").mapInArrow(count, "token int, n long")
             .groupBy("token").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(found["token"].max() + 1 if len(found) else 1, np.int64)
    counts[found["token"]] = found["n"]
    return counts


def laid_out(lists: pa.ListArray, beyond: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids in one row with a gap of `beyond` around each text, the place of each id, and text lengths."""
    ids, lengths = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    gap = max(AROUND)
    places = np.arange(len(ids)) + gap * np.repeat(np.arange(1, len(lengths) + 1), lengths)
    row = np.full(len(ids) + gap * (len(lengths) + 1), beyond, np.int32)
    # Tokens that the counted corpus lacks count as the place beyond a text.
    row[places] = np.minimum(ids, beyond)
    return row, places, lengths


class Network:
    """Weights with the corpus shares of the tokens; the last row of each table stands beyond the texts."""

    def __init__(self, counts: np.ndarray, weights: Weights | None = None):
        draw, size = np.random.default_rng(5), len(counts) + 1
        self.counts = counts
        smooth = np.append(counts, 0) + 1.0
        self.log_share = np.log(smooth / smooth.sum()).astype(np.float32)
        self.cumulative = np.cumsum(smooth / smooth.sum())
        self.weights = weights or tuple(a.astype(np.float32) for a in (
            draw.standard_normal((size, WIDTH)) * 0.3,
            draw.standard_normal((len(AROUND) * WIDTH, WIDTH)) / np.sqrt(len(AROUND) * WIDTH),
            np.zeros((size, WIDTH + 1))))

    def drawn(self, start: float) -> tuple[np.ndarray, np.ndarray]:
        """Tokens at even steps through the corpus shares, and how often each was met."""
        found = np.searchsorted(self.cumulative, (np.arange(DRAWN) + start) / DRAWN)
        return np.unique(found.clip(0, len(self.counts)), return_counts=True)

    def forward(self, row: np.ndarray, places: np.ndarray, start: float = 0.5):
        """The log-lift of each token by its neighbours, and what learning needs besides."""
        embed, mix, out = self.weights
        given = row[places[:, None] + np.array(AROUND)]
        inputs = embed[given].reshape(len(places), len(AROUND) * WIDTH)
        hidden = np.ones((len(places), WIDTH + 1), np.float32)
        np.tanh(inputs @ mix, out=hidden[:, :-1])
        others, times = self.drawn(start)
        own = np.exp(np.einsum("ij,ij->i", hidden, out[row[places]]).clip(-30, 30))
        vectors = out[others]
        vectors[:, -1] += np.log(times)
        rest = hidden @ vectors.T
        np.exp(rest.clip(-30, 30, out=rest), out=rest)
        total = own + rest.sum(1)
        return np.log(own / total * (DRAWN + 1)), (given, inputs, hidden, others, own / total, rest, total)

    def log_chances(self, row: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log-probability of the token at each place, given its neighbours."""
        parts = [self.forward(row, part)[0] + self.log_share[row[part]]
                 for part in np.array_split(places, len(places) // BLOCK + 1)]
        return np.concatenate(parts).astype(np.float64)


class Learner(Network):
    """Improves a copy of the weights by steps that shrink where much was learnt."""

    def __init__(self, network: Network, step: float):
        super().__init__(network.counts, tuple(w.copy() for w in network.weights))
        self.step, self.touched = step, np.zeros(len(network.counts) + 1, np.float32)
        self.learnt = [np.full_like(w, 1e-6) for w in self.weights]

    def descend(self, which: int, rows: np.ndarray | slice, slope: np.ndarray) -> None:
        self.learnt[which][rows] += slope**2
        self.weights[which][rows] -= self.step * slope / np.sqrt(self.learnt[which][rows])

    def learn(self, row: np.ndarray, places: np.ndarray, start: float) -> None:
        _, (given, inputs, hidden, others, own, rest, total) = self.forward(row, places, start)
        _, mix, out = self.weights
        tokens, miss = row[places], ((own - 1) / len(places))[:, None]
        scale = 1 / (total * len(places))[:, None]
        back = (miss * out[tokens] + rest @ out[others] * scale)[:, :-1] * (1 - hidden[:, :-1]**2)
        before = (back @ mix.T).reshape(-1, WIDTH)
        self.descend(1, slice(None), inputs.T @ back)
        self.descend(0, *summed(given.ravel(), before))
        self.descend(2, *summed(np.concatenate([tokens, others]), np.concatenate([miss * hidden, rest.T @ (hidden * scale)])))
        self.touched += np.bincount(tokens, minlength=len(self.touched))


def summed(tokens: np.ndarray, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token once, with the sum of its slopes."""
    order = np.argsort(tokens, kind="stable")
    tokens = tokens[order]
    first = np.flatnonzero(np.diff(tokens, prepend=-1))
    return tokens[first], np.add.reduceat(slopes[order], first)


def packed(tokens: np.ndarray, arrays: list[np.ndarray]) -> pa.RecordBatch:
    cells = [tokens.astype(np.int32), *(a.astype(np.float32) for a in arrays)]
    return pa.RecordBatch.from_arrays([pa.array([c.tobytes()]) for c in cells],
                                      names=["tokens", "touched", "embed", "mix", "out"])


def unpacked(cells: list[bytes]) -> list[np.ndarray]:
    touched, embed, mix, out = (np.frombuffer(c, np.float32) for c in cells[1:])
    return [np.frombuffer(cells[0], np.int32), touched, embed.reshape(-1, WIDTH), mix.reshape(-1, WIDTH),
            out.reshape(-1, WIDTH + 1)]


def trainer(network: Network, round_: int, turns: int) -> Callable:
    """Improves the weights on one in `turns` windows of a task's texts; the next round takes the next ones.

    Only vectors that changed are returned.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec.cache_clear()  # Python workers are used again, and the encoder's words fill much memory
        learner, draw = Learner(network, STEP / (1 + round_)), np.random.default_rng(round_)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                row, places, _ = laid_out(batch.column(0).slice(start, ROWS), len(network.counts))
                chosen = draw.permutation(places[round_ % turns::turns])
                for part in np.array_split(chosen, len(chosen) // BATCH + 1):
                    if len(part):
                        learner.learn(row, part, draw.random())
        if learner.touched.any():
            embed, mix, out = learner.weights
            changed = np.flatnonzero((embed != network.weights[0]).any(1) | (out != network.weights[2]).any(1))
            yield packed(changed, [learner.touched[changed], embed[changed], mix, out[changed]])

    return train


def averaged(size: int) -> Callable:
    """The mean of several weights; a token's vectors count by how often each task met it."""
    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        touched, often = np.zeros(size), np.zeros((size, 1))
        embed, mix, out = np.zeros((size, WIDTH)), 0, np.zeros((size, WIDTH + 1))
        for cells in chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches):
            tokens, times, *more = unpacked(cells)
            weight = times[:, None] + 1e-3
            for total, part in ((touched, times), (often, weight), (embed, more[0] * weight), (out, more[2] * weight)):
                total[tokens] += part
            mix = mix + more[1] * times.sum()
        met = np.flatnonzero(often)
        if len(met):
            yield packed(met, [touched[met], embed[met] / often[met], mix / touched.sum(), out[met] / often[met]])

    return average


def train_network(tokens: DataFrame, share: float = 1 / ROUNDS) -> Network:
    """A network trained on the texts' ids; untrained if there are none.

    Each round learns from another `share` of all windows. By default each window has one turn.
    """
    network = Network(count_tokens(tokens))
    average = averaged(len(network.counts) + 1)
    for round_ in range(ROUNDS):
        found = tokens.select("ids").mapInArrow(trainer(network, round_, round(1 / share)), WEIGHTS)
        some = found.repartition(16).mapInArrow(average, WEIGHTS)
        rows = some.repartition(1).mapInArrow(average, WEIGHTS).collect()
        if not rows:
            break
        met, _, embed, mix, out = unpacked([*map(bytes, rows[0])])
        weights = network.weights[0].copy(), mix, network.weights[2].copy()
        weights[0][met], weights[2][met] = embed, out
        network = Network(network.counts, weights)
    return network


def score_tokens(tokens: DataFrame, network: Network) -> DataFrame:
    """Per document: doc_id, n_tokens long, log_likelihood double, per_token double.

    The likelihood sums the log-probability of every token given its neighbours; the last
    column is its mean, null for a null or empty text. Rows are independent.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec.cache_clear()
        for batch in batches:
            for part in (batch.slice(start, ROWS) for start in range(0, batch.num_rows, ROWS)):
                row, places, lengths = laid_out(part.column(1), len(shared.value.counts))
                ends = np.cumsum(lengths)
                sums = np.append(0, np.cumsum(shared.value.log_chances(row, places)))
                total = sums[ends] - sums[ends - lengths]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(lengths.astype(np.int64)), pa.array(total),
                     pa.array(total / np.maximum(lengths, 1), mask=lengths == 0)],
                    names=["doc_id", "n_tokens", "log_likelihood", "per_token"])

    key = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(
        score, f"doc_id {key}, n_tokens long, log_likelihood double, per_token double")
