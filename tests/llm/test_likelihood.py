"""Token likelihoods: against a plain sum, and on real prose whose words are shuffled."""

from __future__ import annotations

import ast
import random
import sysconfig
from itertools import chain
from pathlib import Path

import numpy as np
import pytest

from dishpatch.llm.bpe import tokenizer_spec
from dishpatch.llm.likelihood import (AROUND, DRAWN, ROUNDS, Network, count_tokens, encode_texts, score_tokens,
                                      train_network, trainer, unpacked)


def tokens(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    return encode_texts(docs, tokenizer_spec())


def scores(spark, texts, network):
    return [r.per_token for r in score_tokens(tokens(spark, texts), network).orderBy("doc_id").collect()]


def shuffled(text, seed):
    words = text.split()
    random.Random(seed).shuffle(words)
    return " ".join(words)


def documentation() -> list[str]:
    """Paragraphs of the standard library's own documentation strings."""
    found = set()
    for path in sorted(Path(sysconfig.get_paths()["stdlib"]).glob("*.py")):
        for node in ast.walk(ast.parse(path.read_text(encoding="utf-8"))):
            if isinstance(node, ast.FunctionDef | ast.ClassDef | ast.Module):
                found |= {" ".join(p.split()) for p in (ast.get_docstring(node) or "").split("\n\n")}
    chosen = sorted(p for p in found if len(p.split()) >= 12)
    random.Random(1).shuffle(chosen)
    return chosen


def test_prose_scores_above_its_shuffled_words(spark):
    tried, learnt = np.split(np.array(documentation(), object), [200])
    network = train_network(tokens(spark, [*learnt]), share=1)
    got = scores(spark, [*tried, *(shuffled(t, i) for i, t in enumerate(tried))], network)
    assert sum(real > mixed for real, mixed in zip(got, got[200:])) >= 180


def test_letters_at_random_score_below_a_language(spark):
    rng = random.Random(3)
    # Made-up Russian sentences.
    parts = (["Старый", "Новый", "Большой", "Добрый"], ["повар", "курьер", "сосед", "доктор"],
             ["быстро", "тихо", "снова"], ["готовит", "несёт", "ищет"], ["горячий суп.", "свежий хлеб.", "чёрный чай."])
    sentences = [" ".join(map(rng.choice, parts)) for _ in range(2_000)]
    noise = ["".join(c if c in " ." else chr(rng.randrange(0x430, 0x450)) for c in s) for s in sentences[:100]]
    got = scores(spark, sentences[:100] + noise, train_network(tokens(spark, sentences[100:]), share=1))
    assert min(got[:100]) > max(got[100:])


def test_scores_are_the_plain_sums(spark):
    texts = ["the cat sat on the mat", None, "", "mat", "the dog sat on the log " * 50, "the cat sat on the mat"]
    coded = tokens(spark, texts)
    network = train_network(coded, share=1)
    embed, mix, out = (w.astype(float) for w in network.weights)
    others, times = network.drawn(0.5)
    beyond = len(network.counts)
    found = {r.doc_id: r for r in score_tokens(coded, network).collect()}
    for doc in coded.collect():
        total = 0
        for i, token in enumerate(doc.ids):
            given = [doc.ids[i + d] if 0 <= i + d < len(doc.ids) else beyond for d in AROUND]
            hidden = np.append(np.tanh(np.concatenate(embed[given]) @ mix), 1)
            own = np.exp(hidden @ out[token])
            every = own + (np.exp(out[others] @ hidden) * times).sum()
            total += np.log(own / every * (DRAWN + 1)) + network.log_share[token]
        row = found[doc.doc_id]
        assert row.n_tokens == len(doc.ids)
        assert row.log_likelihood == pytest.approx(total, rel=1e-4)
        assert row.per_token == (pytest.approx(total / len(doc.ids), rel=1e-4) if doc.ids else None)
    empty = coded.limit(0)
    assert score_tokens(empty, train_network(empty)).count() == 0


def test_every_window_is_learnt_from_once(spark):
    coded = tokens(spark, ["the cat sat on the mat " * 40, None, "mat", "the dog sat on the log " * 50])
    network = Network(count_tokens(coded))
    batches = coded.select("ids").toArrow().to_batches()
    learnt = np.zeros(len(network.counts) + 1)
    for round_ in range(ROUNDS):
        for cells in chain.from_iterable(b.to_pylist() for b in trainer(network, round_, ROUNDS)(iter(batches))):
            met, times, *_ = unpacked([*cells.values()])
            assert len(met) * 5 < len(learnt)  # vectors that stay as they were are not sent
            learnt[met] += times
    assert (learnt[:-1] == network.counts).all()
