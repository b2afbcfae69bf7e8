"""Periodic passages against trying every period at every place, over made-up texts."""

import random

import numpy as np

import brute
from velostar.llm import jobs, periodic


def repetitive(rng, most):
    words = []
    while len(words) < most:
        unit = [rng.choice("abcd") for _ in range(rng.randint(1, 6))]
        words += unit * rng.randint(1, 7) + [rng.choice("abcxyz")] * rng.randint(0, 2)
    return words[:most]


def test_runs_of_many_texts_at_once():
    rng = random.Random(1)
    for _ in range(300):
        texts = [repetitive(rng, rng.randint(0, 60)) for _ in range(rng.randint(1, 4))]
        starts = np.cumsum([0, *map(len, texts)])
        owners, runs = periodic.runs_of_texts(np.array([ord(w) for text in texts for w in text], np.int64), starts)
        assert [(i, *run) for i, run in zip(owners, runs.tolist())] == [(i, *run) for i, text in enumerate(texts) for run in brute.periodic_runs(text)]


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "one", " a a a a a", "a a a a a a ", "la " * 20_000, "x " * 5 + "y", " ".join(str(i % 700) for i in range(3000))]
    texts += [rng.choice([" ", "\n\t"]).join(repetitive(rng, rng.randint(1, 200))) for _ in range(60)]
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], "doc_id int, text string, runs string, start string")
    found = {r.doc_id: r for r in periodic.with_periodic_runs(docs).collect()}
    digests = {r.doc_id: r for r in jobs.periodic_runs_found(docs).collect()}
    for i, text in enumerate(texts):
        words = brute.words(text)
        runs = [(0, 20_000, 1)] if i == 6 else brute.periodic_runs(words)
        assert [tuple(run) for run in found[i].runs] == runs and found[i].start == "y"
        assert found[i].collapsed == brute.without_repetitions(words, runs)
        longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        milli = longest[1] and 1000 * longest[1] // longest[2]
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(digests[i]) == (i, len(runs), *longest, milli, brute.sha(lines), brute.sha(found[i].collapsed))
    assert periodic.with_periodic_runs(docs.where("false")).count() == 0
