"""Text operators against brute force, exact round trips and held-out labels, on small rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerfeed.llm import archives, decontamination, fingerprints, language, licences, near_duplicates, quality, repeats, texts, tokens, toxicity
from ledgerfeed.llm.texts import text_blocks

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
WORDS = "river stone market light harbour winter garden letter bridge morning silver paper engine valley".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 30)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, empty, missing and long texts."""
    base, shared = prose(1, 200), prose(2, 30)
    near = base.split(" ")
    near[50] = "changed"
    texts = [base, base, " ".join(near), None, "", "   ", "one two", "ONE  two", "a" * 400, "a" * 300, "\u00e9\u4e2d" * 60]
    texts += [prose(3, 40) + " " + shared, shared + " " + prose(4, 40), prose(5, 5000), prose(6, 60), prose(6, 60)[:200], "x\x00y" * 40]
    return [(i * 3, t, "en", "s", len(t or ""), "kept") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def brute_force_repeats(rows) -> dict:
    """Bytes, bytes removed, runs removed and digest of the rest for each document, from all strings of 50 bytes."""
    seen, expected = {}, {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for j in range(len(data) - 49):
            if seen.setdefault(data[j : j + 50], i) < i:
                gone[j : j + 50] = [True] * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        expected[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return expected


def test_repeats_equal_brute_force(docs, rows):
    expected = brute_force_repeats(rows)
    found = repeats.remove_repeats(docs, ["doc_id", "score"]).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == expected
    assert sum(e[1] for e in expected.values()) > 1000


def test_common_phrase_spreads_over_suffix_arrays(spark, monkeypatch):
    # made-up documents that share a phrase, every fifth also the words around it
    phrases = [" as everyone here knows ", " as everyone who lives by the river here knows "]
    texts = [prose(i, 8) + phrases[i % 2] + prose(i + 1000, 8) for i in range(120)]
    texts += [prose(2000 + i, 5) + t[30:-30] for i, t in enumerate(texts[::5])]
    rows, arrays, contents = list(enumerate(texts)), [], repeats._contents

    def counted(*a):
        dealt = contents(*a)
        arrays.append(Counter(r["gram"] for r in dealt.select("gram").collect()))
        return dealt

    monkeypatch.setattr(repeats, "ARRAY_SEGMENTS", 20)
    monkeypatch.setattr(repeats, "_contents", counted)
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), ["doc_id"]).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == brute_force_repeats(rows)
    assert max(arrays[0].values(), default=0) <= 20


def brute_force_groups(rows) -> dict:
    """Set size and smallest linked doc_id of each document, from all pairs."""
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_equal_brute_force(docs, rows):
    found = near_duplicates.near_duplicate_groups(docs, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force_groups(rows)
    assert all(r["kept"] == (r["component_id"] == r["doc_id"]) for r in found)


def test_family_of_near_copies_equals_brute_force(spark, monkeypatch):
    """Copies of one text with more and more changes: many similarities lie close to the threshold."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2000)
    pick, rows = random.Random(7), []
    for i in range(150):
        words = prose(8, 120).split(" ")
        for _ in range(pick.randint(0, 5)):
            words[pick.randint(0, 119)] = f"changed{pick.randint(0, 3)}"
        rows.append((i, " ".join(words), "en", "s", 0, ""))
    family = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = near_duplicates.near_duplicate_groups(family, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force_groups(rows)
    assert 5 < len({r["component_id"] for r in found}) < 145


def test_benchmark_overlap_equals_brute_force(spark, docs, rows):
    items = [("b", prose(2, 30)), ("a", prose(2, 30) + " more"), ("short", "One, two!"), ("none", "..."), ("null", None), ("far", prose(99, 20))]
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    windows: dict = {}
    for name, text in items:
        words = split(text)
        for j in range(max(len(words) - 12, 1) if words else 0):
            windows.setdefault(tuple(words[j : j + 13]), set()).add(name)
    found = {r["doc_id"]: r for r in decontamination.find_benchmark_items(
        docs, spark.createDataFrame(items, "item_id string, text string"), ["doc_id"]).collect()}
    hits = 0
    for i, text, *_ in rows:
        words, hit, names = split(text), set(), set()
        for window, who in windows.items():
            for j in range(len(words) - len(window) + 1):
                if tuple(words[j : j + len(window)]) == window:
                    hit.update(range(j, j + len(window)))
                    names |= who
        assert {w for s in found[i]["spans"] for w in range(s["first"], s["end"])} == hit
        assert (found[i]["n_words"], found[i]["items"]) == (len(words), sorted(names))
        hits += len(hit)
    assert hits


def test_tokens_equal_the_library_and_decode(docs, rows):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER))
    definition = tokens.read_definition()
    encoded = tokens.encode_documents(docs, definition, ["doc_id"])
    expected = {i: reference.encode(text or "", add_special_tokens=False).ids for i, text, *_ in rows}
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == expected
    decoded = tokens.decode_documents(encoded, definition, ["doc_id"]).collect()
    assert {r["doc_id"]: r["text"] for r in decoded} == {i: reference.decode(x, skip_special_tokens=False) for i, x in expected.items()}


def test_words_known_in_any_case_are_only_looked_up():
    codec = tokens.WordCodec(tokens.read_definition())
    made, encode_piece = [], codec.pieces.make
    codec.pieces.make = lambda piece: made.append(piece) or encode_piece(piece)
    assert codec.encode("The river, THE RIVER,") == codec.encode("the River, the river,")
    assert made == ["the", "river,"]


def test_table_is_found_by_the_name_that_the_task_brings(monkeypatch):
    monkeypatch.setattr(texts, "_kept_table", {})
    first, second = ("".join(["long ", "name"]) for _ in range(2))
    table = texts.worker_table(first, object)
    list(texts.text_blocks(pa.array(["a text"]), table=second))
    assert texts.worker_table(second, object) is table
    assert next(iter(texts._kept_table)) is second


def test_odd_characters_are_encoded_as_the_library_does(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 3)
    definition = tokens.read_definition()
    reference, codec = Tokenizer.from_str(definition), tokens.WordCodec(definition)
    # made-up texts: separators, special tokens, letters with several lower-case forms, combining marks
    for text in [
        "!\x1c! One\x1fTwo\x85three\xa0four", "end<|endoftext|>OF <|STARTOFTEXT|> text", "\u0130stanbul ISTANBUL",
        "\u03a3\u03a3 \u039f\u03a3 ABC", "Cafe\u0301 caf\u00c9 \u2014 It's", " \n", "",
    ]:
        ids = reference.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == ids


def test_digest_of_decoded_text_is_made_from_the_ids():
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER))
    ids = reference.encode(prose(1, 20), add_special_tokens=False).ids[::-1]
    found = tokens._digests(tokens.read_definition(), np.array(ids, "<u4").tobytes())
    assert found["decoded_sha256"] == hashlib.sha256(reference.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_equal_texts_have_equal_fingerprints(docs):
    pairs, order = fingerprints.with_next(docs)
    assert pairs.count() == order.count() == docs.count()
    made = {r["id"]: r["text"] for r in fingerprints.fingerprint_texts(pairs.select("id", "text"), "id", ["text"]).collect()}
    assert made[0] == made[3] and len(made[0]) == fingerprints.ROUNDS * fingerprints.ROUND
    agree = lambda a, b: sum(x == y for x, y in zip(made[a], made[b])) / len(made[a])
    assert agree(0, 6) > 0.8 and agree(0, 33) < 0.5 and agree(9, 12) == 1 and agree(9, 0) == 0


def test_language_toxicity_and_quality_on_held_out_labels(spark, data_dir):
    location = f"{data_dir}/sf0.01"
    texts = spark.read.parquet(f"{location}/documents.parquet")
    labels = spark.read.parquet(f"{location}/labels.parquet")
    spoken = language.language_predictions(spark, location).join(texts.select("doc_id", "lang"), "doc_id").where("held_out")
    assert spoken.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    toxic = toxicity.toxicity_scores(spark, location).join(labels, "doc_id")
    means = {r["toxic"]: r["m"] for r in toxic.groupBy("toxic").agg(F.avg("score").alias("m")).collect()}
    assert means[1] > means[0] + 0.3
    good = quality.document_quality(spark, location).drop("quality").join(labels, "doc_id")
    assert good.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95


def test_odd_texts_have_defined_answers(spark, docs):
    profiles = language.learn_profiles(docs)
    named = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(docs, profiles, ["doc_id"]).collect()}
    assert named[9] == named[12] == named[15] == "und" and named[0] == "en"
    empty = docs.limit(0)
    assert language.identify_language(empty, language.learn_profiles(empty), ["doc_id"]).count() == 0
    assert near_duplicates.near_duplicate_groups(empty).count() == repeats.remove_repeats(empty, ["doc_id"]).count() == 0
    assert repeats.drop_repeated_passages(docs).columns == near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_benchmark_words_are_cut_out(spark):
    item = " ".join(f"w{i}" for i in range(20))
    benchmark = spark.createDataFrame([("a", item), ("b", "Short item"), ("c", None)], "item_id string, text string")
    long_text = f"{prose(1, 400)}. É {item.upper().replace(' ', ', ')}; short--ITEM, end"
    texts = [long_text, "no item here\n", f"x {item}", item, None, ""]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, spans int")
    cut = lambda: [tuple(r) for r in decontamination.cut_benchmark_spans(docs, benchmark).orderBy("doc_id").collect()]
    expected = [f"{prose(1, 400)}. É , end", "no item here\n", "x ", "", None, ""]
    assert cut() == [(i, t, 7) for i, t in enumerate(expected)]


def test_benchmark_in_several_lots(spark, monkeypatch):
    items = [(f"i{n}", " ".join(f"w{n + i}" for i in range(15))) for n in range(0, 40, 10)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(60))), (1, "w1 w2"), (2, None)], "doc_id bigint, text string")
    find = lambda: sorted(map(tuple, decontamination.find_benchmark_items(docs, benchmark, ["doc_id"]).collect()))
    whole = find()
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 20)
    assert find() == whole
    assert [(r[0], r[1], [tuple(s) for s in r[2]], r[3]) for r in whole] == [
        (1, 2, [], []), (1, 60, [(0, 45)], ["i0", "i10", "i20", "i30"]), (2, 0, [], [])]


def test_licence_notices(spark):
    texts = ["Some words.\nReleased under the MIT License.", "licensed under the apache license, version 2.0", prose(8, 50), None]
    model = licences.LicenceModel([prose(i, 12) for i in range(100)])
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), model, ["doc_id"])
    assert {r["doc_id"]: [n["family"] for n in r["notices"]] for r in found.collect()} == {0: ["mit"], 1: ["apache-2.0"], 2: [], 3: []}


def test_licence_families_are_told_apart():
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
           "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.")
    notices = {
        "This code is licensed under the terms of the MIT license.": "mit", gnu.format(""): "gpl", gnu.format("Lesser "): "lgpl",
        gnu.format("Affero "): "agpl", "Distributed under the BSD license": "bsd",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        # families that the model does not know
        "Licensed under the Eclipse Public License 2.0.": "unknown", "This file is licensed under the Boost Software License.": "unknown",
        # no licences
        "The officer wrote down the license plate of the car.": None, "Qwrtz.": None, "": None,
    }
    # ordinary text has such words too
    ordinary = ["She lost the license plate of her old car.", "The officer wrote to the people of the street.", "He had permission to use the car."]
    model = licences.LicenceModel([prose(i, 12) for i in range(100)] + ordinary * 5)
    ((_, block),) = text_blocks(pa.array(list(notices)))
    assert [[n["family"] for n in found] for found in model.notices(block)] == [[f] if f else [] for f in notices.values()]


def test_wrapped_licence_notices():
    wrapped = {
        "gpl": "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.",
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are\nmet:",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files, to deal",
    }
    model = licences.LicenceModel([prose(i, 12) for i in range(100)])
    texts = [f"{prose(i, 9)}\n{t}\n{prose(i + 9, 9)}" for i, t in enumerate(wrapped.values())]
    texts += ["Released under the MIT License.\nLicensed under the Apache License, Version 2.0."]
    ((_, block),) = text_blocks(pa.array(texts))
    assert [[n["family"] for n in found] for found in model.notices(block)] == [*([f] for f in wrapped), ["mit", "apache-2.0"]]


def test_toxicity_is_learned_at_any_share_of_toxic_labels():
    # made-up features: 1 to 50 are in any document, 60 only in toxic ones
    pick = np.random.default_rng(0)
    for share in (0.1, 0.5, 0.8):
        toxic = (np.arange(400) < 400 * share).astype(int)
        words = [np.append(pick.integers(1, 51, 19), 60 if t else 1) for t in toxic]
        model = toxicity.fit_noisy_or(words, [np.arange(0, 20, 5)] * 400, toxic)
        scores = np.array([model.documents(model.sentences(w, np.arange(0, 20, 5)), np.zeros(4, int), 1)[0] for w in words])
        assert ((scores >= 0.5) == toxic).all()
    untrained = toxicity.fit_noisy_or(words, [np.arange(0, 20, 5)] * 400, np.zeros(400, int))
    assert untrained.documents(untrained.sentences(np.ones(5000, int), np.arange(5000)), np.zeros(5000, int), 1)[0] < 0.5


def test_harmless_sentences_add_up_to_nothing():
    words = [np.array([1, 2, 3]), np.array([1, 2, 4])] * 20
    model = toxicity.fit_noisy_or(words, [np.array([0])] * 40, np.array([1, 0] * 20))
    score = lambda *w: model.documents(model.sentences(np.array(w), np.arange(len(w))), np.zeros(len(w), int), 1)[0]
    assert score(*[4] * 50_000) == 0 and score(*[4] * 50_000, 3) > 0.5


def test_own_columns_survive_the_pipeline_steps(spark):
    text = prose(7, 80)
    docs = spark.createDataFrame([(1, text, "en", 0.25, "own"), (2, text + prose(8, 40), "en", 0.5, "own")],
                                 "doc_id bigint, text string, lang string, score double, n_bytes string")
    for step in (language.keep_known_languages, repeats.drop_repeated_passages):
        left = step(docs)
        assert left.columns == docs.columns
        assert {(r["doc_id"], r["score"], r["n_bytes"]) for r in left.collect()} == {(1, 0.25, "own"), (2, 0.5, "own")}


def test_each_fetch_has_its_own_records_and_missing_values_are_empty(spark):
    rows = [("http://a", "<p>x", "", "2026-01-01"), ("http://a", "<p>x", "", "2026-01-02"), (None, None, None, None)]
    found = spark.createDataFrame(rows, "url string, text string, http_headers string, warc_date string")
    made = archives.derive_records(found, []).collect()
    assert len({r[c] for r in made for c in ("response_id", "metadata_id", "conversion_id")}) == 9
    assert made[2]["conversion"] == ""


def test_long_texts_in_no_known_language_are_far_from_every_profile():
    # made-up text in letters that the profile's language does not have
    grams = np.unique(language.letter_ngrams(prose(1, 300)))[: language.PROFILE_SIZE]
    known = language._Profiles([{"lang": "en", "gram": int(g), "place": i} for i, g in enumerate(grams)], language.PROFILE_SIZE)
    pick = random.Random(0)
    text = "".join(chr(pick.randint(0x3B1, 0x3C9)) for _ in range(5000))
    assert known.closest(text)[1] < language.MIN_SCORE


def test_archive_records_are_linked(spark):
    page = "<html lang=en><title>A &amp; B</title><script>x</script><p>One<p>Two <a href='/n'>n</a></html>"
    pages = spark.createDataFrame([(1, "http://a.example/", page), (2, None, None)], "page_id bigint, url string, html string")
    made = {r["page_id"]: r for r in archives.derive_records(archives.responses(pages, "2026-01-01T00:00:00Z"), ["page_id"]).collect()}
    first = made[1]
    assert first["conversion"] == "A & B\nOne\nTwo n" and "title: A & B\r\n" in first["metadata"] and "outlink: /n" in first["metadata"]
    assert first["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
    for header in (first["metadata_header"], first["conversion_header"]):
        assert f"WARC-Refers-To: {first['response_id']}\r\n" in header
    assert f"Content-Length: {len(first['conversion'].encode())}\r\n" in first["conversion_header"]
    assert made[2]["conversion"] == ""


@pytest.mark.parametrize("page, shown", [
    ("<p>kept</p><!-- never closed <p>gone", "kept"),
    ("one<script>var a = 1;", "one"),
    ("a  b\t c<br>\n\n d <a href='x", "a b c\nd"),
    ("<!--" * 200_000, ""),
    ("<a " * 200_000, ""),
])
def test_pages_with_unclosed_parts(page, shown):
    assert archives.plain_text(page) == shown


def test_page_facts():
    page = "<HTML class=x lang='de'><a>no address</a><a class=y href=\"/a?b&amp;c\">x</a><abbr href=no>"
    assert archives.page_language(page) == "de" and archives.page_links(page) == ["/a?b&c"]
