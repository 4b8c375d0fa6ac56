"""Quality rules, classifier, licences, similarity join and the pipeline, on small made-up texts."""

import math
import random

import numpy as np
import pytest

import corpus_pipeline
from aerolens.llm import licence_scan, line_rules, near_duplicates, quality_classifier

WORDS = "river stone cloud winter market garden letter window bridge harbour music forest silver morning".split()


def prose(seed, n=80):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(40)) for _ in range(n)) + "."


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, row string, words long")


def repeated_by_force(words, width=5):
    windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(width)})


def test_repeated_words_by_brute_force():
    for seed in range(60):
        chosen = random.Random(seed)
        words = [chosen.choice([b"a", b"b", b"c"]) for _ in range(chosen.randrange(30))]
        assert line_rules.repeated_words(words) == repeated_by_force(words)


def test_line_rules(spark):
    menu = " | ".join(WORDS * 2)
    texts = [prose(1), menu, f"{prose(2)}\n{menu[:60]}", None, "", "too short", prose(3, 12) + "\n" + prose(3, 12), "x\x1fy a b " + prose(4)]
    rows = {r["doc_id"]: r for r in line_rules.judge_documents(frame(spark, texts)).collect()}
    assert [rows[i]["kept"] for i in range(8)] == [True, False, True, False, False, False, False, True]
    assert rows[2]["cleaned"] == prose(2) and rows[1]["n_symbols"] == 27
    assert rows[6]["base_failed"] and rows[6]["n_dup_lines"] == 1 and rows[6]["n_repeat_words"] == 24
    assert rows[7]["n_words"] == 82  # only ASCII white space separates words
    kept = line_rules.keep_good_documents(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "row", "words"] and kept.count() == 3


@pytest.mark.parametrize(
    "sentence",
    [
        "یہ شہر دریا کے کنارے آباد ہے اور یہاں کے لوگ صبح سویرے بازار جاتے ہیں۔",
        "پرانا پل، نیا باغ، بڑا بازار",
        "यह नगर नदी के किनारे बसा है और यहाँ के लोग सुबह बाज़ार जाते हैं।",
    ],
)
def test_long_lines_with_punctuation_of_other_scripts_stay(sentence):
    words = [f"{w}{i}" if w.isalpha() else w for i in range(8) for w in sentence.split()]
    line = " ".join(words * (1 + 60 // len(words)))
    assert line_rules.LineRules().clean(line)[0] == line
    bare = "".join(c for c in line if c not in "۔،।")
    assert line_rules.LineRules().clean(bare)[0] == ""


def test_classifier_on_held_out_documents(spark):
    texts = [prose(i) if i % 4 else "### ".join(prose(i).split()) for i in range(400)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 2)], "doc_id long, quality int")
    model = quality_classifier.learn_from_tables(docs, labels)
    rows = quality_classifier.score_documents(docs, model).collect()
    right = np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 4 > 0) for r in rows])
    assert right > 0.95
    odd = quality_classifier.score_documents(frame(spark, [None, ""]), model).collect()
    assert all(0 <= r["score"] <= 1 for r in odd)
    unlearned = quality_classifier.learn_from_tables(docs, labels.limit(0))
    assert quality_classifier.score_documents(docs, unlearned).first()["score"] == 0.5


def test_classifier_needs_no_bad_labels(spark):
    texts = [prose(i) if i % 4 else "### ".join(prose(i).split()) for i in range(800)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, 1) for i in range(800) if i % 4], "doc_id long, quality int")
    rows = quality_classifier.score_documents(docs, quality_classifier.learn_from_tables(docs, labels)).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 4 > 0) for r in rows]) > 0.95


@pytest.mark.parametrize("share", [0.2, 0.5, 0.9])
def test_class_prior_from_positives_and_unlabelled(share):
    random = np.random.default_rng(3)
    good, bad = random.normal(1.5, 1, (6000, 4)), random.normal(-1.5, 1, (3000, 4))
    n = int(3000 * share)
    unlabelled = random.permutation(np.vstack([good[3000 : 3000 + n], bad[: 3000 - n]]))
    found = quality_classifier.estimate_prior(good[:3000], unlabelled, quality_classifier.LearningSettings(steps=300))
    assert abs(found - share) < 0.05


def test_licences(spark):
    texts = [
        "Released under the MIT License. Again: under THE mit-license!",
        "Licensed under the Apache License, Version 2.0 or CC BY-NC 4.0.",
        "This work is licensed under the GNU General Public License, version 3.",
        "The general public has a license; the gnu is an animal.",
        None,
        "...",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ]
    rows = {r["doc_id"]: r for r in licence_scan.scan_licences(frame(spark, texts)).collect()}
    assert [rows[i]["labels"] for i in range(7)] == ["mit", "apache-2,cc-by-nc", "gpl-3", "", "", "", "mit"]
    assert (rows[0]["n_base"], rows[0]["first_word"], rows[0]["last_word"]) == (2, 1, 6)
    assert (rows[1]["n_base"], rows[1]["first_word"], rows[1]["last_word"]) == (2, 3, 9)
    assert (rows[4]["n_words"], rows[4]["score"], rows[4]["first_word"]) == (0, 0.0, None)
    assert rows[2]["base_labels"] == "" and 0 < rows[6]["score"] < 1


def test_file_headers_of_the_gnu_licences(spark):
    header = """/* This program is free software{} you can redistribute it and/or modify
     * it under the terms of the GNU {}General Public License as published by
     * the Free Software Foundation{} either version {} of the License, or
     * (at your option) any later version.
     */"""
    texts = [header.format(";", "", ";", 2), header.format(":", "", ",", 3), header.format(":", "Affero ", ",", 3)]
    rows = licence_scan.scan_licences(frame(spark, [*texts, prose(1)])).collect()
    assert [r["labels"] for r in sorted(rows, key=lambda r: r["doc_id"])] == ["gpl-2", "gpl-3", "agpl-3", ""]


def test_a_text_with_every_notice_gets_every_label(spark):
    notices = licence_scan.NOTICES
    text = f" {prose(1)} ".join(n.text for n in notices)
    row = licence_scan.scan_licences(frame(spark, [prose(2), text, prose(3)])).where("doc_id = 1").first()
    assert row["labels"].split(",") == sorted({n.label for n in notices})


def similar_by_force(texts, threshold=0.8, width=5):
    grams = []
    for t in texts:
        words = (t or "").lower().split()
        width_here = min(width, len(words))
        grams.append({tuple(words[i : i + width_here]) for i in range(len(words) - width_here + 1)} if words else set())
    return [
        {j for j, b in enumerate(grams) if j != i and a and b and len(a & b) >= threshold * len(a | b)}
        for i, a in enumerate(grams)
    ]


@pytest.mark.parametrize(
    "settings", [{}, {"block": 7, "bucket_block": 5}, {"block_grams": 1000}], ids=["whole groups", "few rows a block", "few n-grams a block"]
)
def test_similarity_join_by_brute_force(spark, settings):
    base = prose(9, 150).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 150, 5)]
    texts = [*near, prose(10), prose(10), None, "", "", "two words", "Two  words", *(prose(i) for i in range(20, 40))]
    ties = (1, 2, 3, 7, 12, 50, 333)  # 4n of 5n n-grams are shared, exactly the threshold
    for n in ties:
        words = prose(100 + n, 5 * n + 4).split()
        texts += [" ".join(words[: 4 * n + 4]), " ".join(words)]
    rows = near_duplicates.join_similar(spark, frame(spark, texts), near_duplicates.JoinSettings(**settings)).collect()
    links = similar_by_force(texts)
    assert len(rows) == len(texts)
    found = {r["doc"]["doc_id"]: r for r in rows}
    for i, partners in enumerate(links):
        assert found[i]["n_links"] == len(partners)
        assert all(found[j]["class_id"] == found[i]["class_id"] for j in partners)
    assert len({r["class_id"] for r in rows}) == 1 + 1 + 3 + 1 + 20 + len(ties)


def signatures_of(texts):
    count = math.prod(near_duplicates.choose_bands(near_duplicates.JoinSettings()))
    return np.array([near_duplicates.signature(near_duplicates.ngrams(t, 5), count).astype(np.uint8) for t in texts])


def test_leaders_connect_all_close_signatures():
    random = np.random.default_rng(5)
    signatures = random.integers(0, 3, (6, 40), np.uint8).repeat(30, 0)
    changed = random.random(signatures.shape) < random.random((len(signatures), 1)) / 2
    signatures[changed] += 7
    for unequal in (0, 5, 12, 20):
        root = np.arange(len(signatures))
        member, leader = near_duplicates.leaders(signatures, unequal)
        assert len(set(member)) == len(member)
        root[member] = leader
        close = (signatures[:, None] != signatures).sum(2) <= unequal
        assert (root[:, None] == root)[close].all()


def test_shared_boilerplate_makes_no_candidates():
    boilerplate = prose(1, 100)
    texts = [f"{boilerplate} {prose(i, 100)}" for i in range(2, 300)]
    member, _ = near_duplicates.leaders(signatures_of(texts), near_duplicates.unequal_hashes(near_duplicates.JoinSettings()))
    assert not len(member)


def test_pairs_at_the_threshold_are_found(spark):
    texts = []
    for i in range(500):
        words = prose(1000 + i, 54).split()
        texts += [" ".join(words[:44]), " ".join(words)]  # 40 of 50 n-grams are shared
    rows = near_duplicates.join_similar(spark, frame(spark, texts)).collect()
    assert sum(r["n_links"] == 1 for r in rows) >= 998


def test_similarity_join_without_rows(spark):
    assert near_duplicates.join_similar(spark, frame(spark, [])).collect() == []


def test_pipeline_keeps_one_clean_copy(spark, tmp_path):
    clean = [prose(i) for i in range(60)]
    texts = [*clean, clean[0], *("### ".join(prose(i).split()) for i in range(100, 120))]
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(i, int(i < 61), 0) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == set(range(60))
