"""Corpus operators against plain versions that look at every place of a text. All texts are made up."""

import collections
import itertools
import math
import random
import re
import zlib
from hashlib import sha256

import numpy as np

from orderlake.llm import bpe, decontamination, license_scan, packing, personal_data


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_packed_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(bpe.default_vocabulary())
    texts = ["", None, "one", "é\n\tü 7 " * 900, " ".join(f"w{n}" for n in range(3000)), "same", "same"]
    pieces = collections.defaultdict(list)
    for r in packing.pack_documents(documents(spark, texts)).collect():
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    assert len(pieces) == len(texts)
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        own = sorted(pieces[doc_id])
        assert [start for start, *_ in own] == [0, *itertools.accumulate(length for _, length, *_ in own)][:-1]
        assert own == [(a, n, zlib.crc32(ids[a : a + n].tobytes()), len(ids)) for a, n, *_ in own] and sum(n for _, n, *_ in own) == len(ids)


def luhn(digits):
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits_of(text):
    return re.sub("[^0-9]", "", text)


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(n) <= 255 for n in t.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 13 <= len(digits_of(t)) <= 19 and luhn(digits_of(t))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits_of(t)) <= 15),
]


def test_personal_data_is_what_the_plain_patterns_match(spark):
    rng = random.Random(3)
    bits = ["4111 1111 1111 1111", "4111", "+1 (826) 555-4081", "10.0.0.1", "256.1.1.1", "jo@mail.example", "@", ".", "+", "-", " ", "a", "7", "00", "é", "\n", "(", ")"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(14))) for _ in range(4000)]
    want = {}
    for doc_id, text in enumerate(texts):
        spans = [[f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(rule, text) if holds(m[0])] for kind, rule, holds in PERSONAL]
        want[doc_id] = (*map(len, spans), sha256(",".join(sum(spans, [])).encode()).hexdigest())
    assert all(sum(row[kind] for row in want.values()) > 20 for kind in range(4))
    rows = personal_data.find_personal_data(documents(spark, texts), None).collect()
    assert {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in rows} == want


def test_license_names_are_found_word_by_word(spark):
    rng = random.Random(4)
    bits = ["MIT", "license", "Apache", "LICENSE", "general", "Public", "é", "mit", "x1", "licenses"]
    gaps = [" ", "  ", "\n", ", ", "-", "", "_"]
    texts = ["".join(rng.choice(bits) + rng.choice(gaps) for _ in range(rng.randrange(12))) for _ in range(1500)] + [" ,", "", None]
    want = {}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [
            (n, label) for label, name in license_scan.PHRASES.items() for n in range(len(words)) if words[n : n + len(name.split())] == name.split()
        ]
        starts = [n for n, _ in places]
        want[doc_id] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    assert {row[4] for row in want.values()} >= {"", "mit", "apache", "gpl"}
    rows = license_scan.find_licenses(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows} == want


def shingles(words):
    return [tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))]


def test_benchmark_items_are_those_of_all_windows(spark):
    rng = random.Random(6)
    word = lambda: f"w{rng.randrange(400)}"
    opening = [word() for _ in range(12)]
    # Half of the items begin alike, so shingles differ in weight.
    items = [opening * (n % 2) + [word() for _ in range(rng.randrange(25, 70))] for n in range(12)]
    texts = []
    for _ in range(150):
        copy = list(rng.choice(items))
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = word()
        texts.append([word() for _ in range(rng.randrange(30))] + copy + [word() for _ in range(rng.randrange(30))])
    holders = collections.Counter(s for item in items for s in set(shingles(item)))
    weigh = lambda some: sum(1 + math.log(len(items)) - math.log(max(1, holders[s])) for s in some)
    want = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            own, every = shingles(item), shingles(text)
            windows = [set(every[n : n + len(own)]) for n in range(max(1, len(every) - len(own) + 1))]
            best = max(weigh(w & set(own)) / weigh(w | set(own)) for w in windows)
            if best >= decontamination.SIMILARITY:
                want[doc_id, item_id] = round(best, 6)
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in enumerate(items)], "item_id long, text string")
    rows = decontamination.find_items(documents(spark, map(" ".join, texts)), benchmark).collect()
    assert 50 < len(want) < 150
    assert {(r.doc_id, r.item_id): round(r.similarity, 6) for r in rows} == want
