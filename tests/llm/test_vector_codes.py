"""Vector codes against codebooks trained by measuring every distance."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from orderlake.llm import pivots, vector_codes


def test_nearest_entries_match_all_distances():
    rng = np.random.default_rng(0)
    for size, spread in ((200, 3), (200, 400), (50, 2**27), (0, 5)):
        # Small spreads give many ties.
        vectors, entries = rng.integers(-spread, spread, (size, 6)), rng.integers(-spread, spread, (40, 6))
        chosen = pivots.choose_pivots(entries, 5)
        got = pivots.nearest_entries(vectors, pivots.distances(vectors, chosen), entries, pivots.distances(entries, chosen))
        every = pivots.squared(vectors[:, None], entries[None])
        assert (got[0] == every.argmin(axis=1)).all() and (got[1] == every.min(axis=1)).all()


def plain(rows):
    """The same result from all distances, for rows of id, vector and label."""
    rows = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = max(len(r[1]) for r in rows)
    width += -width % 4
    x = np.array([[*r[1], *[0] * (width - len(r[1]))] for r in rows], float)
    parts = np.clip(np.floor(x * 1024), -(2**27), 2**27).astype(np.int64).reshape(len(rows), 4, -1)
    codes, books, errors = [""] * len(rows), [], [0] * len(rows)
    for part in parts.transpose(1, 0, 2):
        book = part[:256].copy()
        for turn in range(5):
            every = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = every.argmin(axis=1)
            for entry in np.unique(nearest) if turn < 4 else ():
                book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        books += book.ravel().tolist()
        codes = [code + f"{entry:02x}" for code, entry in zip(codes, nearest.tolist())]
        errors = [error + more for error, more in zip(errors, every.min(axis=1).tolist())]
    by_label = Counter()
    for (_, _, label), error in zip(rows, errors):
        by_label[label] += error
    checksum = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    return sorted(((r[0], code, error, by_label[r[2]], checksum) for r, code, error in zip(rows, codes, errors)), key=str)


def found(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_all_embeddings_match_all_distances(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    assert found(vector_codes.vector_codes(spark, small_tables)) == plain(list(map(tuple, rows)))


# Made up for the test: unusable, short, repeated and very large vectors, and missing ids and labels.
ODD = [
    (1, None, 1), (2, [1.0, None, 0.0, 0.0, 1.0], 1), (3, [float("nan")] * 5, 1), (4, [float("inf")] * 5, None), (5, [0.1, -0.1, 0.2, 0.3, 0.5], 1),
    (6, [0.1], None), (6, [0.1], None), (7, [1e30, -1e30, 0.0, 0.0, 0.0], 2), (None, [0.5] * 5, 2), (8, [], 0),
]


@pytest.mark.parametrize("rows", [ODD, ODD * 40])
def test_odd_vectors_match_all_distances(spark, rows):
    vectors = spark.createDataFrame([(*row, "clash") for row in rows], "vec_id long, embedding array<double>, label int, code string")
    assert found(vector_codes.compress(vectors.repartition(3))) == plain(list(rows))


def test_no_usable_vectors(spark):
    assert vector_codes.compress(spark.createDataFrame(ODD[:4], "vec_id long, embedding array<double>, label int")).collect() == []
