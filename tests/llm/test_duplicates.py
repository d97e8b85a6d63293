import random
from itertools import combinations

import numpy as np

from flowsentry.llm.components import connected_components
from flowsentry.llm.embeddings import similar_embeddings
from flowsentry.llm.near_duplicates import near_duplicates


def components(nodes, links):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 40)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    df = spark.createDataFrame([*links, (5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(df).collect()}
    expected = components({x for link in links for x in link}, links)
    assert found == {n: c for n, c in expected.items() if any(n in link and link[0] != link[1] for link in links)}


def brute_force(texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(texts, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in components(texts, links).items()}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefg", k=5)) for _ in range(300)]
    texts = {}
    for group in range(25):
        words = rng.choices(vocabulary, k=rng.randrange(3, 150))
        for _ in range(rng.randrange(1, 12)):
            copy = [rng.choice(vocabulary) if rng.random() < 0.03 else w for w in words]
            texts[len(texts)] = " ".join(copy)
    texts |= {900: None, 901: "", 902: " \n\t ", 903: "one two", 904: "One TWO", 905: "word " * 30000, 906: "word " * 30000}
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "id long, text string, node string").repartition(3)
    found = {r.id: (r.n_shingles, r.component) for r in near_duplicates(df, "id", "text").collect()}
    assert found == brute_force(texts)


def test_near_duplicates_of_null_and_repeated_keys(spark):
    df = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "a b c")], "id long, text string")
    found = sorted((r.id or 0, r.component or 0, r.kept) for r in near_duplicates(df, "id", "text").collect())
    assert found == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicates(df.limit(0), "id", "text").count() == 0


def test_embeddings_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("flowsentry.llm.embeddings.TILE_VECTORS", 20)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[rng.integers(12)] + rng.normal(size=16) * rng.choice([0.05, 0.2, 0.4])).astype("float32").tolist() for _ in range(150)]
    rows = [(i, v, i % 3 if i % 10 else None) for i, v in enumerate(vectors)]
    rows += [(200 + i, vectors[1], 1) for i in range(5)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, [None] * 16, 1), (304, [float("inf")] * 16, 1), (305, [], 1), (306, vectors[1][:8], 1)]
    found = {r.id: (r.n_links, r.component) for r in similar_embeddings(spark.createDataFrame(rows, "id long, v array<float>, label int"), "id", "v", "label").collect()}
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v, label in rows if label is not None and v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)}
    label = {r[0]: r[2] for r in rows}
    links = [(a, b) for a, b in combinations(unit, 2) if label[a] == label[b] and unit[a] @ unit[b] >= 0.93]
    least = components([r[0] for r in rows], links)
    assert len(links) > 50
    assert found == {i: (sum(i in link for link in links), c) for i, c in least.items()}
