"""The corpus operators against plain Python versions, on small odd rows and on the small tables."""

import collections
import hashlib
import itertools
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from orderlake.llm import (
    bpe,
    decontamination,
    deobfuscation,
    fingerprints,
    fm_index,
    jaccard_join,
    license_scan,
    packing,
    personal_data,
    repeated_passages,
    secret_scan,
    simple8b,
    tagger,
    token_files,
    toxicity,
)
from orderlake.llm.memory import kept_by_worker
from orderlake.llm.words import word_hashes

PASSAGE = " ".join(f"word{i}" for i in range(40))
# Made up for the tests: nulls, empty and repeated rows, one id with two texts, a column that clashes with results.
ODD_ROWS = [
    (1, PASSAGE), (2, PASSAGE), (2, PASSAGE), (3, PASSAGE + " and a little more"), (4, None), (5, ""), (6, "  \n "), (7, "one two"),
    (7, "password = hunter2hunter2 and jo@mail.example.org"), (None, "no id here"), (8, "ONE two"), (9, "x " * 60), (10, "a\x01b  c\n d é"),
    (11, "Released under the MIT License."), (12, "call +1 (826) 555-4081 or 10.0.0.1"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*row, "clash", 1) for row in ODD_ROWS], "doc_id long, text string, spans string, score int")


@pytest.fixture(scope="module")
def small(spark, small_tables):
    return spark.read.parquet(f"{small_tables}/documents.parquet")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    made = Tokenizer.from_file(bpe.default_vocabulary())
    made.encode_special_tokens = True
    return made


def texts_by_id(docs):
    return sorted(((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))


def test_simple8b_round_trip_from_every_block():
    rng = np.random.default_rng(0)
    for case in range(60):
        lengths = rng.integers(0, 700, rng.integers(1, 5))
        ids = rng.integers(0, 2**63, lengths.sum(), dtype=np.uint64) >> rng.integers(0, 64, lengths.sum()).astype(np.uint64)
        words, n_words, block_starts, n_blocks, escaped = simple8b.pack(ids, lengths)
        assert (simple8b.unpack(words, escaped) == ids).all() and n_words.sum() == len(words)
        at, block, first = 0, 0, 0
        for length, own, blocks in zip(lengths, n_words, n_blocks):
            for nth in range(blocks):
                got = simple8b.unpack(words[at + block_starts[block + nth] : at + own], escaped)
                assert (got == ids[first + nth * simple8b.BLOCK : first + length]).all()
            at, block, first = at + own, block + blocks, first + length


def test_remembered_words_give_the_tokenizers_ids(tokenizer):
    encoder, rng = bpe.TextEncoder(bpe.read_vocabulary()), np.random.default_rng(1)
    made_up = ["".join(rng.choice(list("ab ,.\n\t '1é日ªʰ\x1c"), 14)) for _ in range(3000)]
    for text in ["", " ", "a  b", "don't stop.", "x\n y", "<|endoftext|> z", *made_up]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_marks_and_line_ends_give_the_tokenizers_ids(tokenizer):
    encoder = bpe.TextEncoder(bpe.read_vocabulary())
    for text in ["one two.\nThree, four\n\nfive", "a it's\n's b_ c!?\nd", "end \nstart. \n x", "é,\nß. 12.\n½, don't\nll"]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def test_texts_encoded_together_give_the_tokenizers_ids(tokenizer):
    encoder, rng = bpe.TextEncoder(bpe.read_vocabulary(), 20_000), np.random.default_rng(2)
    made_up = ["".join(rng.choice(list("abc  ,.'s1\n\té日😀\xa0\x1c"), rng.integers(0, 25))) for _ in range(5000)]
    for texts in [[], [""], ["", "a ", " b", "c\n ", "", "\n", "d'", "s", ""], made_up[:2500], made_up[2500:]]:
        ids = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode_all(texts).to_pylist()]
        assert ids == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_texts_encoded_together_look_each_piece_up_once(monkeypatch):
    looked_up = []
    of = bpe._Words.of
    monkeypatch.setattr(bpe._Words, "of", lambda words, parts: looked_up.extend(parts) or of(words, parts))
    bpe.TextEncoder(bpe.read_vocabulary()).encode_all(["one two, two.\nOne two"] * 1000)
    assert sorted(looked_up) == sorted(["one", " two", ",", ".", "\n", "One"])


def test_token_files_remember_many_rare_words():
    class Token:
        id = 7

    class Model:
        merged = 0

        def tokenize(self, word):
            self.merged += 1
            return [Token]

    encoder = bpe.worker_encoder(bpe.read_vocabulary(), token_files.REMEMBERED_BYTES)
    words = bpe._Words(Model(), encoder.words.most_bytes)
    rare = ["".join(letters) for letters in itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=4)]
    for _ in range(2):
        for word in rare:
            words[word]
    assert words.model.merged == len(rare)


@pytest.mark.parametrize("name", ["odd", "small"])
def test_token_files_hold_all_ids_in_order(spark, tokenizer, tmp_path, request, name):
    docs = request.getfixturevalue(name)
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    want, start = [], 0
    for doc_id, text in texts_by_id(docs):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, token_files.END_ID]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_checksums(spark, str(tmp_path / "ids")).collect()), key=lambda r: r[1]) == want
    assert sum(len(r.ids) for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()) == start


def test_packed_pieces_cover_every_document_once(odd):
    rows = packing.pack_documents(odd).collect()
    by_sequence = collections.defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for pieces in by_sequence.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [0, *itertools.accumulate(n for _, n in pieces)][:-1] and sum(n for _, n in pieces) <= packing.CAPACITY
    assert sum(r.length for r in rows) == sum(r.doc_tokens for r in rows if r.start == 0)


def test_assignment_leaves_less_than_one_sequence_of_padding():
    lengths = np.random.default_rng(0).integers(1, 6000, 500).tolist()
    pieces = packing.assign(lengths)
    assert len({p[3] for p in pieces}) == -(-sum(lengths) // packing.CAPACITY)
    loads = collections.Counter()
    for _, _, length, sequence, _ in pieces:
        loads[sequence] += length
    assert max(loads.values()) <= packing.CAPACITY


def test_packing_encodes_only_a_part_of_a_group_at_once():
    class Encoder:
        most = 0

        def encode_all(self, texts):
            self.most = max(self.most, sum(map(len, texts)))
            return pa.array([bytes([len(text) % 251, 0, 0, 0]) for text in texts], pa.large_binary())

    texts = ["a" * (900_000 + i) for i in range(12)]
    batches = [pa.RecordBatch.from_pydict({"doc_id": list(range(at, at + 6)), "text": texts[at : at + 6]}) for at in (0, 6)]
    encoder = Encoder()
    groups = list(packing.coded_groups(batches, encoder))
    assert [ids for ids, _ in groups] == [list(range(9)), [9, 10, 11]]
    assert [ids for _, coded in groups for ids in coded] == [bytes([len(t) % 251, 0, 0, 0, packing.END_ID, 0, 0, 0]) for t in texts]
    assert encoder.most < packing.GROUP_CHARACTERS / 2


def jaccard_components(rows):
    sets, parent = [], {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        sets.append((doc_id, {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
        parent[doc_id] = doc_id

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (i, a), (j, b) in itertools.combinations([s for s in sets if s[1] and s[0] is not None], 2):
        if 100 * len(a & b) >= 80 * len(a | b):
            x, y = root(i), root(j)
            parent[max(x, y)] = min(x, y)
    return sorted(((i, len(s), root(i)) for i, s in sets), key=str)


@pytest.mark.parametrize("name", ["odd", "small"])
def test_similar_documents_match_all_pairs(request, name):
    docs = request.getfixturevalue(name)
    assert sorted(map(tuple, jaccard_join.similar_documents(docs).collect()), key=str) == jaccard_components(texts_by_id(docs))


def test_hashing_words_needs_no_memory_of_them():
    held = kept_by_worker("another purpose", dict)
    hashes = word_hashes([b"one", b"two", b"one"])
    assert hashes[0] == hashes[2] != hashes[1] and hashes.all() and len(word_hashes([])) == 0
    assert kept_by_worker("another purpose", dict) is held


def test_fm_index_counts_every_pattern():
    rng = np.random.default_rng(0)
    for _ in range(50):
        text = np.concatenate([[1, 2, 3], rng.integers(0, 4, 40), [0]])
        patterns = rng.integers(1, 4, (10, 3))
        low, high = fm_index.FmIndex(text, 3).search(patterns)
        assert (high - low).tolist() == [sum((text[i : i + 3] == p).all() for i in range(len(text) - 2)) for p in patterns]


@pytest.mark.parametrize("name", ["odd", "small"])
def test_repeated_passages_match_a_table_of_all_windows(request, name):
    docs, first = request.getfixturevalue(name), {}
    rows = [(doc_id, text.encode().split()) for doc_id, text in texts_by_id(docs)]
    place = lambda doc_id, i: (doc_id is not None, doc_id or 0, i)
    for doc_id, words in rows:
        for i in range(len(words) - 19):
            key = tuple(words[i : i + 20])
            first[key] = min(first.get(key, place(doc_id, i)), place(doc_id, i))
    want = []
    for doc_id, words in rows:
        gone = set()
        for i in range(len(words) - 19):
            if first[tuple(words[i : i + 20])] < place(doc_id, i):
                gone |= set(range(i, i + 20))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    for common_places in (repeated_passages.COMMON_PLACES, 3):
        assert sorted(map(tuple, repeated_passages.without_repeats(docs, common_places).collect()), key=str) == sorted(want, key=str)


def test_disguised_words_are_restored(small):
    costs = toxicity.character_model(small)
    # Insults stand here because the score must see through their disguises.
    for written, plain in {"1d10t": "idiot", "idiooot": "idiot", "m0r0n!": "moron", "tra$h": "trash", "$cum": "scum", "the": "the"}.items():
        assert deobfuscation.restore(written, costs) == plain


def test_insults_are_found_in_every_disguise(small):
    # Insults and disguises made up for the test.
    model = toxicity.ToxicityModel(toxicity.character_model(small), {"stupid": 3.0, "ass": 3.0, "scum": 3.0})
    spaced = ["you are a s t u p i d person", "such a s s", "s c u m!", "he is s  t  u  p  i  d."]
    drawn_out = ["stuupid", "st" + "u" * 60 + "pid", "sstupidd"]
    for text in [*spaced, *drawn_out, "a$$", "you a$$!", "$cum"]:
        assert model.evidence([text])[0, 2] == 3.0, text
    for text in ["you are a person", "as a rule", "a b c", "x " * 60, "", "$$ !! 455"]:
        assert model.evidence([text])[0, 2] == 0.0, text
    assert deobfuscation.restore("stuupid", model.costs) == deobfuscation.restore("st" + "u" * 60 + "pid", model.costs) == "stupid"


def test_toxicity_of_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = toxicity.toxicity_scores(spark, tables).where("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.95 * len(rows) and not any(r.predicted and not r.toxic for r in rows)


def test_toxicity_without_labels_or_documents(spark, odd):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scores = [r.toxicity for r in toxicity.with_toxicity(odd, toxicity.train(odd, none)).collect()]
    assert len(scores) == len(ODD_ROWS) and all(0 <= s < 0.5 for s in scores)
    assert toxicity.with_toxicity(odd.limit(0), toxicity.train(odd.limit(0), none)).count() == 0


def test_secret_spans_match_regular_expressions(odd, small):
    rules = [(kind, re.compile(pattern, re.A), least) for kind, pattern, least in secret_scan.BASE_RULES]
    for docs in (odd, small):
        want = [
            (doc_id, sorted((m.start(), n, m.end()) for n, (_, rule, least) in enumerate(rules) for m in rule.finditer(text) if len(m[m.lastindex or 0]) >= least))
            for doc_id, text in texts_by_id(docs)
        ]
        got = [(r.doc_id, [tuple(s) for s in r.spans if s.kind < 3]) for r in secret_scan.find_secrets(docs).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_secrets_of_long_texts_and_rows_without_an_id(spark):
    # Made-up checksums, after words of odd width.
    lines = [f"ü{n} " + hashlib.sha256(b"%d" % n).hexdigest() for n in range(30_000)]
    text = "\n".join(lines)
    docs = spark.createDataFrame([(None, text), (None, "password=hunter22"), (None, None), (7, "x")], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secret_scan.find_secrets(docs.where("doc_id = 7")).collect()}
    assert found == {7: []}
    spans = sorted(([tuple(s) for s in r.spans] for r in secret_scan.find_secrets(docs.where("doc_id is null")).collect()), key=len)
    hexadecimal = re.compile(secret_scan.BASE_RULES[2][1])
    assert spans == [[], [(0, 0, 17)], [(m.start(), 2, m.end()) for m in hexadecimal.finditer(text)]]


def test_trigram_queries_are_alternatives():
    assert secret_scan.trigram_query("(token|api_?key)=") == [frozenset({"api", "key"}), frozenset({"tok", "oke", "ken"})]
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []


def test_personal_data_rules_and_masks(odd):
    text = "mail jo.81@mail7.example.com, +1 (826) 555-4081, 4111 1111 1111 1111, 10.0.0.256 and 10.0.0.1"
    assert [text[a:b] for _, a, b in personal_data.rule_spans(text)] == ["jo.81@mail7.example.com", "10.0.0.1", "4111 1111 1111 1111", "+1 (826) 555-4081"]
    masked = {r.text for r in personal_data.masked(odd, None).collect()}
    assert "call [PHONE] or [IP]" in masked and None in masked
    assert personal_data.find_personal_data(odd, None).count() == len(ODD_ROWS)


def test_tagger_learns_spans_it_has_not_seen():
    rng = np.random.default_rng(0)

    def made(n):
        # Invented addresses in invented sentences.
        name = lambda k: "".join(rng.choice(list("abcdefghij"), k))
        return [f"{name(5)} {name(3)} {rng.integers(10, 99)} {name(4)}@{name(5)}.example.com {name(6)}, {name(4)} {name(7)}" for _ in range(n)]

    trained = personal_data.train_tagger(made(400), steps=120)
    held_out = made(100)
    right = sum(spans == personal_data.rule_spans(text) for text, spans in zip(held_out, personal_data.tagged_spans(held_out, trained)))
    assert right >= 80


def test_tagger_slopes_match_differences():
    net, rng = tagger.Tagger(5), np.random.default_rng(0)
    x, y = rng.integers(0, 98, (7, 3)), rng.integers(0, 5, (7, 3))
    net.weights = {k: w.astype(np.float64) for k, w in net.weights.items()}
    _, slopes = net.loss_slopes(x, y)
    for k, slope in slopes.items():
        i = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        net.weights[k][i] += 1e-3
        above, _ = net.loss_slopes(x, y)
        net.weights[k][i] -= 2e-3
        below, _ = net.loss_slopes(x, y)
        net.weights[k][i] += 1e-3
        assert slope[i] == pytest.approx((above - below) / 2e-3, rel=1e-2, abs=1e-4)


def test_fingerprints_add_up():
    whole = fingerprints.fingerprint("a b\nc d\nx y z")
    assert whole == fingerprints.fingerprint("x y z\na b\nc d")
    assert whole - fingerprints.fingerprint("c d") == fingerprints.fingerprint("a b\nx y z")


def test_likeness_of_long_repetitive_texts():
    text = "word " * 40_000
    own, edited = fingerprints.fingerprint(text), fingerprints.edited_text(text, "other " * 40_000)
    assert fingerprints.likeness(own, fingerprints.edited_fingerprint(text, own, edited)) > 0.9


def test_every_document_is_edited_with_the_next(odd):
    texts = [text for _, text in texts_by_id(odd)]
    want = sorted(hashlib.sha256(fingerprints.edited_text(a, b).encode()).hexdigest() for a, b in zip(texts, texts[1:] + texts[:1]))
    assert sorted(r.edited_sha256 for r in fingerprints.compare_with_next(odd, 3).collect()) == want
    assert fingerprints.compare_with_next(odd.limit(0)).count() == 0


def test_neighbours_do_not_depend_on_the_number_of_ranges(spark):
    docs = spark.range(0, 3000, 7).selectExpr("id - 900 as doc_id", "concat('text ', id, repeat(' x', id % 9)) as text")
    found = [sorted(map(tuple, fingerprints.compare_with_next(docs, n).select("doc_id", "edited_sha256", "near_next").collect())) for n in (1, 23)]
    assert len(found[0]) == docs.count() and found[0] == found[1]


def test_license_names_and_notices(spark, odd):
    rows = [(1, "x, The MIT  License. y GNU general public license"), (2, "Licensed under CC BY-NC 4.0."), (3, "commit license"), (4, None)]
    got = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(got[0]) == (1, 9, 2, 2, 6, "gpl,mit", "gpl,mit", 1.0)
    assert tuple(got[1]) == (2, 7, 0, None, None, "", "cc", 1.0)
    assert (got[2].n_base, got[2].labels, got[3].n_words, got[3].score) == (0, "", 0, 0.0)
    assert license_scan.find_licenses(odd).count() == len(ODD_ROWS)


def test_wrapped_license_notices(spark):
    bsd = """/* Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following
 * conditions are met: */"""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    # The same words far apart are no notice.
    scattered = "\n".join(word + " and so on" * 5 for word in bsd.split())
    rows = [(1, f"x = 1\n{bsd}\ny = 2"), (2, mit), (3, mit.replace("\n", "\r\n# ")), (4, scattered), (5, "\n".join(bsd.split()))]
    got = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.labels, r.score) for r in got] == [("bsd", 1.0), ("mit", 1.0), ("mit", 1.0), ("", 0.0), ("bsd", 1.0)]


def test_notices_of_related_licenses(spark):
    gnu = """This {} is free software; you can redistribute it and/or modify it under
the terms of the GNU {}General Public License as published by the Free Software Foundation; either
version 3 of the License, or (at your option) any later version."""
    texts = {
        "gpl": gnu.format("program", ""), "gpl,lgpl": gnu.format("library", "Lesser "), "agpl,gpl": gnu.format("program", "Affero "),
        "isc": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
        "mpl": """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
        "unlicense": "This is free and unencumbered software released into the public domain.",
        "cc": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "apache": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.""",
        "": "The terms of the public program are free: you can use this software for any purpose.",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    assert [r.labels for r in license_scan.find_licenses(docs).orderBy("doc_id").collect()] == list(texts)


def test_benchmark_items_are_found_also_when_changed(spark, odd):
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, "one two"), (3, None), (4, " ".join(f"other{i}" for i in range(30)))], "item_id long, text string")
    changed = PASSAGE.replace("word39", "another")
    docs = odd.select("doc_id", "text").union(spark.createDataFrame([(20, f"before {changed} after")], "doc_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (20, 1), (7, 2), (8, 2)}
    assert decontamination.without_items(odd, items).columns == odd.columns


def test_similarity_does_not_depend_on_item_blocks(spark, odd, monkeypatch):
    rows = [(i, f"{PASSAGE} own{i} end{i}") for i in range(4)] + [(9, " ".join(f"other{i}" for i in range(30)))]
    items = spark.createDataFrame(rows, "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{PASSAGE} own1 end1"), (2, f"{PASSAGE} own2 changed")], "doc_id long, text string")
    whole = sorted(map(tuple, decontamination.find_items(docs, items).collect()))
    monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", 2)
    assert whole and sorted(map(tuple, decontamination.find_items(docs, items).collect())) == whole


def test_copies_with_the_same_id_or_none_are_dropped(spark):
    other = PASSAGE.replace("word", "term")
    rows = [(1, PASSAGE), (1, PASSAGE), (None, PASSAGE), (2, PASSAGE), (None, other), (None, other), (None, "alone"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, PASSAGE), (None, other), (None, "alone"), (3, None)], key=str)


def test_pipeline_keeps_clean_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, small_tables)
    kept = packed.select("doc_id").distinct().count()
    assert 0.6 * docs.count() <= kept < docs.count()
