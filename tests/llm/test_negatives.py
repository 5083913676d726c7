"""Hard negatives against a search of all rows."""

import numpy as np

from platelens.llm import negatives


def plain(rows, anchors):
    out = []
    vectors = {i: (label, np.floor(np.array(x, dtype=float) * 256).astype(int)) for i, x, label in rows}
    for a in anchors:
        label, x = vectors[a]
        scores = sorted((-int(x @ v), i, own) for i, (own, v) in vectors.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fits[:10], 1)]
    return sorted(out)


def test_negatives_equal_a_search_of_all_rows(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 0.3, (4, 6))
    rows = [(i, [float(x) for x in centres[i % 4] + rng.normal(0, 0.2, 6)], i % 4) for i in range(600)]
    rows += [(600 + i, rows[i % 3][1], i % 4) for i in range(60)]  # ties
    rows += [(700, [0.0] * 6, 1), (701, [1.0] * 6, 9)]
    odd = [(800, None, 1), (801, [1.0] * 6, None), (802, [1.0, None] * 3, 1), (803, [float("nan")] * 6, 2),
           (804, [float("inf")] * 6, 2), (805, [1.0] * 5, 2), (None, [1.0] * 6, 1), (806, [], 0)]
    table = spark.createDataFrame(rows + rows[:50] + odd, "vec_id long, embedding array<double>, label int")
    anchors = [i for i in range(0, 800, 50) if i < 702]
    want = plain(rows, anchors)
    assert len(want) > 300
    for block in (negatives.BLOCK_ROWS, 90):
        monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
        monkeypatch.setattr(negatives, "BLOCK_ANCHORS", block // 8)
        asked = table.where("vec_id % 50 = 0").withColumn("anchor_id", table.label)
        assert sorted(map(tuple, negatives.hard_negatives(table, asked).collect())) == want
    assert negatives.hard_negatives(table.limit(0), table).count() == 0


def test_reading_stops_before_the_lists_end():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-20, 20, (20_000, 4))
    vectors[:40] += 300
    lists = negatives.SortedLists(np.arange(len(vectors)), vectors)
    read = []
    lists.rising = type("Counted", (np.ndarray,), {"__getitem__": lambda self, at: (read.append(np.size(at[0])), np.asarray(self)[at])[1]})(
        lists.rising.shape, lists.rising.dtype, lists.rising.copy())
    (ids, scores), = lists.best(vectors[0], np.ones(len(vectors), dtype=bool), [(0, 1 << 40)], 5)
    order = np.lexsort((np.arange(len(vectors)), -(vectors @ vectors[0])))[:5]
    assert list(ids) == list(order) and list(scores) == list((vectors @ vectors[0])[order])
    assert sum(read) < vectors.size / 10
