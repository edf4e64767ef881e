"""Similarity joins against brute force over small rows, with hot groups and odd rows."""

import random
from collections import Counter

import numpy as np

from textlens.llm import near_vectors, shingle_join, similar


def classes(count, pairs):
    """Smallest position that links reach, for every position."""
    least = list(range(count))
    while True:
        before = list(least)
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def shingle_set(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        folded = folded.replace(space, " ")
    words = [word for word in folded.split(" ") if word]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_documents_link_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "GROUP_SHINGLES", 4000)  # several groups to a cluster
    draw = random.Random(1)

    def word():
        return "".join(draw.choices("abcdefgh", k=5))

    passage = " ".join(word() for _ in range(60))
    base = [word() for _ in range(80)]
    texts = [None, "", " \n\t", "one", "ONE", "a b c d", "a b c d", "a b c d e", "Ä b", "ä b", "x " * 30000]
    texts += [" ".join(base)] * 20
    for _ in range(80):  # near copies at all distances
        copy = list(base)
        for _ in range(draw.randint(1, 5)):
            copy[draw.randrange(80)] = word()
        texts.append(" ".join(copy))
    texts += [passage + " " + " ".join(word() for _ in range(draw.randint(5, 90))) for _ in range(60)]
    sets = list(map(shingle_set, texts))
    pairs = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    docs = spark.createDataFrame(
        [(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, set string, cluster int"
    ).repartition(5)
    rows = sorted(shingle_join.join_documents(docs).collect())
    assert [row.n_shingles for row in rows] == list(map(len, sets))
    assert [row.component_id for row in rows] == classes(len(texts), pairs)


def test_vectors_link_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "GROUP_VECTORS", 30)
    draw = np.random.default_rng(3)
    rows = [(list(map(float, draw.standard_normal(16))), draw.integers(0, 2).item()) for _ in range(60)]
    centre = draw.standard_normal(16)
    rows += [(list(map(float, centre + 0.12 * draw.standard_normal(16))), 1) for _ in range(90)]
    rows += [(list(map(float, centre)), 1)] * 25 + [(list(map(float, 3 * centre)), 1), (list(map(float, centre)), 0)]
    usable = len(rows)
    rows += [(None, 1), ([], 1), ([0.0] * 16, 1), ([float("nan")] + [1.0] * 15, 1), ([None] + [1.0] * 15, 1)]
    rows += [(list(map(float, centre)), None)]
    units = np.array([vector for vector, _ in rows[:usable]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([label for _, label in rows[:usable]])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    table = spark.createDataFrame(
        [(i, vector, label, "x") for i, (vector, label) in enumerate(rows)],
        "vec_id long, embedding array<double>, label int, vector string",
    )
    found = sorted(near_vectors.link_vectors(table).collect())
    assert [row.n_links for row in found] == [*linked.sum(axis=1).tolist(), *[0] * (len(rows) - usable)]
    assert [row.component_id for row in found] == classes(len(rows), np.argwhere(linked).tolist())
    assert all(row.kept == (row.vec_id == row.component_id) for row in found)


def test_near_vectors_of_two_dimensions(spark):
    draw, rows = np.random.default_rng(12), []
    for i in range(0, 40, 2):
        one = draw.standard_normal(16 if i % 4 else 24)
        rows += [(i, one.tolist(), 1), (i + 1, (one + 0.01 * draw.standard_normal(len(one))).tolist(), 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = near_vectors.link_vectors(vectors).orderBy("vec_id").collect()
    assert [(row.n_links, row.component_id) for row in found] == [(1, i - i % 2) for i in range(40)]


def test_lattice_points_are_nearest():
    """The chosen points belong to E8, and no neighbour of theirs is nearer."""
    points = np.random.default_rng(2).uniform(-3, 3, (200, 8))
    chosen, other = near_vectors.nearest_e8(points)
    for found in (chosen, other):
        assert ((found % 2 == found[:, :1] % 2).all(axis=1)).all()
        assert (found.sum(axis=1) % 4 == 0).all()
    roots = [np.array([a * (k == i) + b * (k == j) for k in range(8)]) for i in range(8) for j in range(i) for a in (1, -1) for b in (1, -1)]
    roots += [np.array(signs) / 2 for signs in np.array(np.meshgrid(*[[1, -1]] * 8)).reshape(8, -1).T if signs.prod() > 0]
    assert len(roots) == 240
    least = ((points - chosen / 2) ** 2).sum(axis=1)
    for root in roots:
        assert (least <= ((points - chosen / 2 - root) ** 2).sum(axis=1) + 1e-9).all()


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = similar.connected(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert Counter(row.component for row in found) == {0: 41, 100: 40, 200: 2}
    assert len({row.id for row in found}) == len(found)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert shingle_join.join_documents(docs).count() == 0
    assert near_vectors.link_vectors(vectors).count() == 0


def test_rows_are_split_into_likely_ones_and_the_rest(spark):
    rows = spark.range(2_000).selectExpr("nullif(id, 5) as id", "id as number")
    wanted = spark.range(0, 2_000, 10)
    likely = [r.number for r in shingle_join.likely_in(rows, wanted, "id").collect()]
    rest = [r.number for r in shingle_join.likely_in(rows, wanted, "id", rest=True).collect()]
    assert sorted(likely + rest) == list(range(2_000))
    assert set(range(0, 2_000, 10)) <= set(likely) and len(likely) < 400
    assert len(shingle_join.likely_in(rows, wanted.limit(0), "id", rest=True).collect()) == 2_000
