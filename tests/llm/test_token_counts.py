"""Token counts against the library that the model file is made for."""

import random

import pytest
import sentencepiece

from aerolens.llm import token_counts
from aerolens.llm.vocabularies import vocabulary_path

PATH = vocabulary_path(token_counts.MODEL)
PARTS = ["a", "th", "e", "ing", "the", "THE", " ", "  ", "▁", "é", "ß", "中", "न", "ि", "😀", "\n", "\t", "\0", "1", "²", "_", "=====", "....", "<s>", "<0x0A>"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


def some_texts(count, longest):
    dice = random.Random(5)
    return ["".join(dice.choices(PARTS, k=dice.randint(0, longest))) for _ in range(count)]


def test_totals_equal_the_library(library):
    counter = token_counts.model_counter(PATH)
    texts = [*some_texts(3000, 14), "a" * 5000, " " * 300, "=" * 999 + "x", "well-known words, as they come.\n" * 50]
    wrong = [t for t in texts if counter.index(t).total != len(library.encode(t))]
    assert not wrong


def test_every_prefix_and_budget(library):
    counter = token_counts.model_counter(PATH)
    for text in some_texts(150, 10):
        index = counter.index(text)
        counts = [len(library.encode(text[:n])) for n in range(len(text) + 1)]
        assert [index.tokens_of_first(n) for n in range(len(text) + 1)] == counts
        for budget in range(0, max(counts) + 2):
            assert index.characters_within(budget) == max(n for n, c in enumerate(counts) if c <= budget)


def test_tables(spark, library):
    long_text = "An unusually long text. " * 3000
    rows = [(1, "two words", "x"), (1, "two words", "x"), (2, None, "x"), (3, "", "x"), (None, "no id", "x"), (4, long_text, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = {(r["doc_id"], r["n_bytes"]): r for r in token_counts.count_tokens(docs, PATH, limit=100).collect()}
    assert token_counts.count_tokens(docs, PATH).count() == len(rows)
    assert got[2, 0]["n_tokens"] == got[3, 0]["n_tokens"] == 0 and not got[2, 0]["over_limit"]
    row = got[4, len(long_text)]
    assert row["n_tokens"] == len(library.encode(long_text)) and row["over_limit"]
    kept = row["fitting_chars"]
    assert len(library.encode(long_text[:kept])) <= 100 < len(library.encode(long_text[: kept + 1]))
    assert token_counts.count_tokens(docs.limit(0), PATH).count() == 0


def test_other_kinds_of_model_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2 as model_file

    model = model_file.ModelProto()
    with open(PATH, "rb") as data:
        model.ParseFromString(data.read())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="white space"):
        token_counts.model_counter(str(tmp_path / "other.model"))
