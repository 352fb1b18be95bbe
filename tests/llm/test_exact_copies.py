"""The cuckoo index against a dictionary, and exact copies against groups of equal texts."""

import hashlib
import random
from collections import defaultdict

import pytest

from orderlake.llm.cuckoo import CuckooIndex
from orderlake.llm import exact_copies

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def digest(n):
    return hashlib.sha256(str(n).encode()).digest()


def test_index_behaves_like_a_dictionary():
    rng, index, live = random.Random(0), CuckooIndex(2), {}
    for _ in range(20_000):
        n = rng.randrange(3_000)
        assert index.get(digest(n)) == live.get(n)
        if n in live:
            assert index.delete(digest(n)) == live.pop(n)
        else:
            index.insert(digest(n), _)
            live[n] = _
        assert len(index) == len(live)
    assert dict(index) == {digest(n): value for n, value in live.items()}
    assert index.delete(digest(-1)) is None


def test_digests_with_the_same_mark_are_told_apart():
    # Same mark and buckets, other contents: only the stored digest tells them apart.
    index, alike = CuckooIndex(), [b"\1\2" + bytes(8) + bytes([n]) * 22 for n in range(8)]
    for n, d in enumerate(alike):
        index.insert(d, n)
    assert [index.get(d) for d in alike] == list(range(8))
    assert index.get(b"\1\2" + bytes(8) + b"\xff" * 22) is None


def groups(rows):
    """Expected rows, with ids that may be missing."""
    by_text = defaultdict(list)
    for doc_id, text in rows:
        by_text[(text or "").encode().translate(_LOWER)].append(doc_id)
    out = []
    for text, ids in by_text.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text).hexdigest()) for i in ids]
    return sorted(out, key=str)


def found(frame):
    return sorted(map(tuple, frame.collect()), key=str)


# Made up for the test: nulls, repeated rows and ids, letters that only other rules would fold, one long text.
ODD = [
    (1, "Abc"), (2, "aBC"), (2, "aBC"), (2, "other"), (None, "abc"), (None, "none"), (None, "none"), (3, None), (-4, ""), (5, "É"), (6, "é"),
    (7, "long " * 100_000), (8, "LONG " * 100_000), *[(n, "hot") for n in range(10, 60)],
]


@pytest.mark.parametrize("most", [exact_copies.LIVE_DIGESTS, 3])
def test_odd_rows_match_groups_of_equal_texts(spark, most):
    docs = spark.createDataFrame([(*row, 1, "clash") for row in ODD], "doc_id long, text string, group_size int, digest string")
    assert found(exact_copies.find_copies(docs.repartition(3), most)) == groups(ODD)
    assert found(exact_copies.find_copies(docs.limit(0), most)) == []


def test_large_groups_are_joined_like_small_ones(spark, monkeypatch):
    # With a share of one in ten, some groups are large and some are not.
    monkeypatch.setattr("orderlake.llm.groups.LARGE_SHARE", 10)
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    assert found(exact_copies.find_copies(docs)) == groups(ODD)


def test_all_documents_match_groups_of_equal_texts(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").collect()
    assert found(exact_copies.exact_copies(spark, small_tables)) == groups(map(tuple, rows))


def test_stored_digests_gain_and_lose_documents(spark, lake_root):
    docs = spark.createDataFrame([(1, "a"), (2, "A"), (3, "b")], "doc_id long, text string")
    digests = exact_copies.text_digests(docs)
    more = exact_copies.text_digests(spark.createDataFrame([(4, "B")], "doc_id long, text string"))
    live = exact_copies.live_texts(digests.union(more).where("doc_id <> 2"), lake_root)
    assert sorted((r.keep_id, r.group_size) for r in live.collect()) == [(1, 1), (4, 2)]
