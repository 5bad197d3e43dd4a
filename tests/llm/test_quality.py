"""Quality scores on held-out rows. The texts are made up for the test."""

import numpy as np

from meterpulse.llm import quality

WORDS = "red green blue one two three four five six seven eight nine ten eleven twelve".split()


def made_up(n, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        words = rng.choice(WORDS, rng.integers(5, 300))
        good = i % 3 > 0
        rows.append((i, " ".join(words if good else [w + "%%%" for w in words]), good))
    return rows


def test_chunks_cover_every_window():
    for n in (quality.CHUNK, quality.CHUNK + 1, 1000, 5000):
        covered = np.zeros(n - quality.WIDTH + 1, bool)
        for start in quality.chunk_starts(n):
            assert 0 <= start <= n - quality.CHUNK
            covered[start:start + quality.POSITIONS] = True
        assert covered.all()


def test_held_out_texts_are_told_apart(spark):
    rows = made_up(240, 5)
    docs = spark.createDataFrame([(i, text, 0.1) for i, text, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows], "doc_id long, quality int")
    network = quality.learn_quality(docs, labels.filter("doc_id < 160"))
    odd = spark.createDataFrame([(1000, None, 0.1), (None, "", 0.1), (1001, "one " * 100_000, 0.1)], docs.schema)
    found = quality.quality_scores(docs.filter("doc_id >= 160").union(odd), network).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == 83 and all(0 <= r.score <= 1 for r in found)
    assert scores[1000] == scores[None]
    assert np.mean([(scores[i] >= 0.5) == good for i, _, good in rows[160:]]) > 0.95


def test_without_both_labels_nothing_is_learnt(spark):
    docs = spark.createDataFrame([(1, "one"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        network = quality.learn_quality(docs, some)
        assert [r.score for r in quality.quality_scores(docs, network).collect()] == [0.5, 0.5]
    assert quality.quality_scores(docs.limit(0), quality.ByteNetwork.fresh()).count() == 0
