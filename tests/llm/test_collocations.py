"""Collocations against a plain count of all phrases."""

import re
from collections import Counter

import pytest

from orderlake.llm import collocations


def plain(rows, least, top):
    """The same result from dictionaries of all phrases."""
    counts, n = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in frequent.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    covered[part] = max(covered[part], a)
        found = []
        for p, a in frequent.items():
            if covered[p] and 100 * covered[p] >= 50 * a:
                continue
            score, _, l, r = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


# Made up for the test: nulls, empty and repeated rows, line ends and tabs, other alphabets, and an uneven hot phrase.
ODD = [
    *[("en", "New York is big. New York!\tnew york, new\nyork")] * 4, ("en", None), (None, "a b c a b c"), (None, "a b A B C;a b c"), ("und", "a b c"),
    ("fr", ""), ("fr", "  \t ,,, "), ("el", "Άλφα βήτα ΆΛΦΑ βήτα Άλφα βήτα"), *[("en", "the same words " * 50)] * 3, ("en", "x" * 5000), ("en", "\x00 \x01 \x00 \x01 \x00 \x01"),
]


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame([(1, *row, "clash") for row in ODD], "doc_id long, lang string, text string, score string")


def test_odd_rows_match_plain_counts(odd):
    for least, top in ((2, 2000), (3, 2)):
        got = sorted(map(tuple, collocations.find_collocations(odd, least, top).collect()))
        assert got and got == plain(ODD, least, top)


def test_small_shards_and_long_stripes_merge_to_the_same_counts(odd, lake_root):
    found = []
    for n, sizes in enumerate([{}, {"shard_bytes": 50, "at_once": 40, "long_stripe": 1}]):
        phrases, words = collocations.phrase_counts(odd.repartition(5), f"{lake_root}/{n}", 2, **sizes)
        found.append((sorted(map(tuple, phrases.collect())), sorted(map(tuple, words.collect()))))
    assert found[0][0] and found[0] == found[1]


def test_all_documents_match_plain_counts(spark, small_tables):
    rows = spark.read.parquet(f"{small_tables}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, collocations.collocations(spark, small_tables).collect())) == plain(rows, 10, 2000)


def test_no_documents(odd):
    assert collocations.find_collocations(odd.limit(0)).collect() == []
