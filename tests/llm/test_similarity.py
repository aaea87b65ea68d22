"""Near duplicates, components, neighbours and toxicity against brute force or held-out rows."""

import numpy as np
import pytest

from wardflow.llm import neighbours, simhash, toxicity
from wardflow.llm.components import components


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, n) for n in range(6, 50)] + [(7, 7), (None, 3), (200, 199)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(5, 50), 5), 199: 199, 200: 199}


@pytest.mark.parametrize("block", [8192, 20])
def test_groups_equal_all_pairs(docs, block):
    texts = [None, "", "one two"] + [f"alpha beta gamma delta {i % 3} w{j}" for i in range(3) for j in range(25)]
    texts += [" ".join(f"t{i}w{j}" for j in range(80)) + end for i in range(10) for end in ("", " more")]
    texts += [texts[5]] * 20
    prints = np.array([simhash.fingerprint(t) for t in texts], dtype=np.uint64)
    group = list(range(1, len(texts) + 1))
    changed = True
    while changed:
        changed = False
        for i in range(len(texts)):
            for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4).tolist():
                if group[j] > group[i]:
                    group[j], changed = group[i], True
    rows = simhash.groups(docs(texts), block=block).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group, 1))
    kept = simhash.keep_first(docs(texts))
    assert {r["doc_id"] for r in kept.collect()} == set(group) and kept.columns == docs(texts).columns


def test_every_close_pair_shares_an_anchor():
    random = np.random.default_rng(4)
    a = random.integers(0, 1 << 63, 1000).astype(np.uint64) << np.uint64(1)
    b = a.copy()
    for i in range(1000):
        for bit in random.choice(64, i % 5, replace=False):
            b[i] ^= np.uint64(1 << int(bit))
    places = [{(r, x) for r, x in zip(*map(np.ndarray.tolist, simhash.anchors(p)))} for p in (a, b)]
    assert {r for r, _ in places[0] & places[1]} == set(range(1000))


def test_neighbours_against_brute_force(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(400, 16)).round(3)
    vectors[50:90] = vectors[50]  # more copies than a result holds
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(400), -scores.round(9))).tolist() if i != q][:10]
        assert len(found[q]) == 10 and all(abs(s - scores[i]) < 1e-9 for i, s in found[q])
        hits += len(set(best) & {i for i, _ in found[q]})
    assert set(found) == set(range(0, 400, 20)) and hits >= 0.9 * 200
    assert neighbours.nearest(table.where("vec_id >= 400"), table).count() == 0


def test_toxicity_on_held_out_texts(spark, docs):
    random = np.random.default_rng(6)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]

    def text(i):  # insults stand in every third text
        own = random.choice(words, 40).tolist()
        return " ".join([*own[:20], *["you", "idiot", "scum"] * (i % 3 == 0), *own[20:]])

    table = docs([text(i) for i in range(600)])
    labels = spark.createDataFrame([(i + 1, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit(table, labels)
    scored = model.score(docs([text(i) for i in range(60)] + [None, ""]), "text", "toxicity").orderBy("doc_id").collect()
    assert all((r["toxicity"] >= 0.7) == (i % 3 == 0) for i, r in enumerate(scored[:60]))
    assert all(0 <= r["toxicity"] < 0.7 for r in scored[60:])
    assert toxicity.fit(table, labels.where("toxic = 0")).score(table, "text", "t").where("t > 0").count() == 0
