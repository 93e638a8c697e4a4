"""Similar documents and vectors, compared with a check of every pair."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from shoplens.llm.lattice import nearest_lattice_points, similar_vectors
from shoplens.llm.setjoin import near_duplicates


def smallest_reachable(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_set_join_finds_the_groups_of_all_pairs(spark):
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "One two", "one  TWO", "one two three four five", "É a b c d e", "é a b c d e"]
    shared = " ".join(pick.choices(vocabulary, k=40))
    for _ in range(6):
        base = pick.choices(vocabulary, k=90)
        texts += [" ".join(base)] * 2
        for edits in (1, 2, 3, 5, 8):
            copy = list(base)
            for at in pick.sample(range(90), edits):
                copy[at] = pick.choice(vocabulary)
            texts += [" ".join(copy), f"{shared} {' '.join(copy)}"]
    texts.append(" ".join(pick.choices(vocabulary, k=30_000)))
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    sets = {i: shingles(t) for i, t, _ in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    label = smallest_reachable(sets, links)
    assert found == {i: (len(sets[i]), label[i]) for i in sets}


def test_set_join_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (None, None), (0, "a b")]
    found = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == [(0, 1, 0), (1, 1, 0), (1, 1, 0), (None, 0, None), (None, 1, None)]


def test_vectors_link_as_in_a_check_of_every_pair(spark):
    random_ = np.random.default_rng(5)
    centres = random_.normal(size=(60, 48))
    vectors = [(c + random_.normal(scale=s, size=48)).tolist() for c in centres for s in (0.05, 0.12, 0.2, 0.25)]
    vectors += [vectors[0], [2 * x for x in vectors[0]], [0.0] * 48, [float("nan")] * 48, [None] * 48, None, [], [1.0]]
    docs = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<double>, component_id int")
    found = {r["vec_id"]: r for r in similar_vectors(docs).collect()}
    assert len(found) == len(vectors)
    unit = np.array(vectors[:242])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    links = [(a, b) for a, b in itertools.combinations(range(242), 2) if near[a, b]]
    total = sum(r["n_links"] for r in found.values())
    assert 0.95 * 2 * len(links) <= total <= 2 * len(links)
    assert found[240]["component_id"] == found[241]["component_id"] == found[0]["component_id"] == 0
    for i in range(242, len(vectors)):
        assert (found[i]["n_links"], found[i]["component_id"]) == (0, i)
    assert similar_vectors(spark.createDataFrame([], docs.schema)).collect() == []


def test_lattice_points_are_nearest():
    x = np.random.default_rng(1).normal(size=(200, 8))
    near = nearest_lattice_points(x) / 2
    whole = np.isclose(near, np.rint(near)).all(1)
    half = np.isclose(near - 0.5, np.rint(near - 0.5)).all(1)
    assert (whole | half).all() and (near.sum(1) % 2 == 0).all()
    assert (((x - near) ** 2).sum(1) <= 1 + 1e-9).all()  # no point is further than 1 from the lattice
