"""Near-duplicate operators, compared with all pairs."""

from __future__ import annotations

import random

import numpy as np

from basketlens.llm import embedding_dedup, jaccard_join
from basketlens.llm.components import connected_components
from basketlens.llm.embedding_dedup import near_duplicate_embeddings
from basketlens.llm.jaccard_join import drop_near_duplicates, near_duplicates


def roots(n, links):
    """Smallest node that links lead to."""
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_chain_a_star_and_a_circle(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 80)] + [(90, 91), (91, 92), (92, 90), (95, 95)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 50 for i in range(50, 80)} | {i: 90 for i in (90, 91, 92)}


def test_near_duplicates_equal_all_pairs(spark):
    random.seed(5)
    some = lambda n: [f"w{random.randrange(5000)}" for _ in range(n)]
    texts = []
    for _ in range(12):
        base = some(120)
        for edits in (0, 0, 1, 2, 6):
            own = list(base)
            for _ in range(edits):
                own[random.randrange(len(own))] = "new"
            texts.append(" ".join(own))
    texts += ["one two", "One, two!", "", None, "!!", " ".join(some(20_000))]
    sets = []
    for t in texts:
        own = (t or "").lower().replace(",", "").replace("!", "").split()
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set())
    links = [
        (i, j) for i in range(len(sets)) for j in range(i) if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, id string")
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    root = roots(len(texts), links)
    assert [rows[i].component_id for i in range(len(texts))] == root
    assert [rows[i].n_links for i in range(len(texts))] == [sum(i in pair for pair in links) for i in range(len(texts))]
    kept = drop_near_duplicates(docs.unionAll(docs.limit(3)))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(root))


def test_pairs_are_found_in_deeply_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    random_ = np.random.default_rng(4)
    first = random_.integers(0, 3, (1500, 64), dtype=np.uint32)
    second = first.copy()
    for row in second:
        row[random_.permutation(64)[:13]] += 3
    rows = [(i, bytearray(s.tobytes())) for i, s in enumerate(np.concatenate([first, second]))]
    found = jaccard_join._candidates(spark.createDataFrame(rows, "id bigint, sketch binary"), 0.8, 0.99)
    pairs = {(min(r), max(r)) for r in found.distinct().collect()}
    assert len(pairs & {(i, i + 1500) for i in range(1500)}) >= 0.98 * 1500


def test_near_duplicate_embeddings_equal_all_pairs(spark):
    random_ = np.random.default_rng(2)
    centres = random_.standard_normal((20, 32))
    vectors = [(c + random_.standard_normal(32) * 0.08).tolist() for c in centres for _ in range(12)]
    vectors += [vectors[0], [0.0] * 32, [float("nan")] * 32, None, [None] * 32, [], [1.0, 2.0]]
    rows = [(i, v, None if i == 5 else i % 2) for i, v in enumerate(vectors)]
    unit = np.array([v for v in vectors[:241]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([-1 if r[2] is None else r[2] for r in rows[:241]])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(near, False)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r for r in near_duplicate_embeddings(table).collect()}
    assert len(found) == len(rows)
    counts = np.array([found[i].n_links for i in range(241)])
    assert (counts <= near.sum(1)).all() and counts.sum() >= 0.97 * near.sum() > 100
    assert all(found[i].n_links == 0 and found[i].kept for i in range(241, len(rows)))


def test_few_pairs_of_embeddings_are_compared(spark, sf001):
    """Sharing a cell is what gets a pair compared; most vectors of a label never do."""
    rows = spark.read.parquet(f"{sf001}/../sf0.1/embeddings.parquet").where("label is not null and embedding is not null")
    vectors = rows.selectExpr(
        "vec_id as id", "cast(label as bigint) as label", "size(embedding) as size", "vec_id as key", "1L as copies", "embedding"
    )
    met = embedding_dedup._in_blocks(embedding_dedup._with_cells(vectors, 0.2))
    pairs = lambda groups: groups.selectExpr("coalesce(sum(count * (count - 1) / 2), 0)").first()[0]
    compared = pairs(met.groupBy("label", "size", "run", "cell", "block").count())
    assert compared < 0.01 * pairs(vectors.groupBy("label", "size").count())


def test_large_cells_count_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 8)
    random_ = np.random.default_rng(3)
    centre = random_.standard_normal(16)
    rows = [(i, (centre + random_.standard_normal(16) * 0.01).tolist(), 1) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    assert {tuple(r)[1:3] for r in near_duplicate_embeddings(table).collect()} == {(59, 0)}


def test_a_cosine_of_one_links_equal_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [0.0, 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = {r.vec_id: r.component_id for r in near_duplicate_embeddings(table, cosine=1.0).collect()}
    assert found == {1: 1, 2: 1, 3: 3}
