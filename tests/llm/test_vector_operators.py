"""Vector operators against brute force, on random vectors made for these tests."""

import numpy as np
import pytest

from botsift.llm import vector_dedup, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 16))
    near = base[:60] + rng.normal(scale=0.06, size=(60, 16))
    group = base[:1] + rng.normal(scale=0.05, size=(40, 16))
    vectors = np.concatenate((base, near, group, base[:30], 3 * base[30:40])).astype(np.float32)
    made = [(i, v.tolist(), int(i % 300 % 3)) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    return made + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, made[0][1], None), (None, made[1][1], 1)]


@pytest.mark.parametrize("cell_rows", [vector_dedup.CELL_ROWS, 7])
def test_links_match_all_pairs(spark, rows, cell_rows, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", cell_rows)  # 7 cuts the larger buckets into blocks
    fine = [r for r in rows if r[1] and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    unit = np.array([r[1] for r in fine], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in fine])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    reach = linked
    for _ in range(8):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    ids = np.array([10**9 if r[0] is None else r[0] for r in fine])
    expected = {r[0]: (n - 1, int(ids[own].min())) for r, n, own in zip(fine, linked.sum(1), reach)}
    frame = spark.createDataFrame(rows, SCHEMA)
    found = vector_dedup.near_duplicate_vectors(frame, missed=1e-7).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.n_links, row.component_id) == expected.get(row.vec_id, (0, row.vec_id))
        assert row.kept == (row.vec_id == row.component_id)
    assert vector_dedup.near_duplicate_vectors(frame.where("false")).count() == 0


def test_search_finds_the_nearest(spark, rows):
    frame = spark.createDataFrame(rows + rows[:5], SCHEMA)
    found = vector_search.nearest_vectors(frame, every=10, k=5).toPandas()
    fine = {r[0]: np.array(r[1], float) for r in rows
            if r[0] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])}
    right = 0
    for query, own in found.groupby("query_id"):
        order = sorted((-float((v * fine[query]).sum()), i) for i, v in fine.items() if i != query)[:5]
        assert sorted(own["rank"]) == [1, 2, 3, 4, 5]
        right += len({i for _, i in order} & set(own.vec_id))
    assert found.query_id.nunique() == sum(i % 10 == 0 for i in fine)
    assert right >= 0.9 * len(found)
    few = vector_search.nearest_vectors(frame.where("vec_id < 3"), every=10, k=5)
    assert few.count() == 2
    assert vector_search.nearest_vectors(frame.where("false")).count() == 0


def test_each_vector_is_sent_to_one_block(spark, rows, monkeypatch):
    frame = spark.createDataFrame([r for r in rows if r[0] is not None and r[0] < 440], SCHEMA)
    whole = {(r.query_id, r.rank): r.vec_id for r in vector_search.nearest_vectors(frame, every=3, k=4).collect()}
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 100)
    monkeypatch.setattr(vector_search, "PART_ROWS", 60)
    seen = spark.sparkContext.accumulator(0)
    search = vector_search._search_block

    def counted(batches, *args):
        def count():
            for batch in batches:
                seen.add(batch.column("asks").false_count)
                yield batch
        return search(count(), *args)

    monkeypatch.setattr(vector_search, "_search_block", counted)
    cut = {(r.query_id, r.rank): r.vec_id for r in vector_search.nearest_vectors(frame, every=3, k=4).collect()}
    assert cut.keys() == whole.keys()
    assert sum(cut[at] == whole[at] for at in cut) >= 0.9 * len(cut)
    assert seen.value == frame.count()
