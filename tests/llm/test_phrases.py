"""Phrase mining against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

from aerolens.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string"


def counted(rows, least, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            text = f" {' '.join(p)} "
            if any(len(q) > len(p) and text in f" {' '.join(q)} " and 100 * b >= 80 * a for q, b in frequent.items()):
                continue
            score, cut = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows():
    dice = random.Random(3)
    words = ["a", "b", "New", "YORK", "Ürün", "x-ray", "\xa0", "\0", "c\td", "e. f", "stop!", "line\nend", "…"]
    rows = [(i, " ".join(dice.choices(words, k=dice.randint(0, 60))), dice.choice(["en", "en", "", None]), "clash") for i in range(300)]
    rows += [(900, "copy of one passage, word for word", "en", None)] * 40
    return rows + [(901, None, "en", None), (902, "", None, None), (903, "one two " * 20_000, "de", None), (904, "same " * 5000, "fr", None)]


def test_equals_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    for least, top in ((5, 2000), (30, 7)):
        got = phrases.mine_phrases(spark, docs, least, top)
        assert sorted(map(tuple, got.collect())) == counted(rows, least, top)


def test_no_documents_and_no_frequent_phrases(spark):
    docs = spark.createDataFrame(made_up_rows()[:3], SCHEMA)
    assert phrases.mine_phrases(spark, docs.limit(0)).count() == 0
    assert phrases.mine_phrases(spark, docs).count() == 0


def test_chunks_share_words_and_equal_passages():
    text = b" ".join(b"w%d" % i for i in range(2000))
    chunks = list(phrases.text_chunks(text))
    starts = [c.split(b" ")[:-3] for c in chunks]
    assert b" ".join(w for words in starts for w in words) == text
    later = set(phrases.text_chunks(b"another beginning " + text))
    assert len(set(chunks) - later) <= 1
