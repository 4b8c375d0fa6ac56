"""Tokenizing, token files and packing, against the tokenizer libraries themselves."""

import base64
import io
import os
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from aerolens.llm import byte_bpe, packing, pieces, token_files
from aerolens.llm.store import RunFolder
from aerolens.llm.vocabularies import library_coder, vocabulary_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Odd texts made up for the tests.
TEXTS = [
    "It's 12½ o'clock,  isn't it?\n\n  \t Yes!",
    "",
    None,
    "<|endoftext|> is ordinary text",
    "日本語 and “quotes” é é \x85\xa0x \x1c y",
    "a" * 5000,
    " ".join(f"word{i} thing" for i in range(3000)),
    "same",
    "same",
]
SCHEMA = "doc_id long, text string, ids string"


def docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)


def test_bpe_equals_the_library(spark):
    path = vocabulary_path(byte_bpe.RANKS_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {r["doc_id"]: r for r in byte_bpe.encode_texts(docs(spark), path).collect()}
    encoder, _ = byte_bpe.rank_coder(path)
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert rows[i]["ids"] == library.encode_ordinary(text or "")
        assert encoder.decode(rows[i]["ids"]) == (text or "").encode()


def test_long_and_short_pieces_merge_alike():
    encoder, _ = byte_bpe.rank_coder(vocabulary_path(byte_bpe.RANKS_FILE))
    words = [b"abracadabra", b"xxxxxxx", b"internationalisation", b"qzqzqz"]
    for word in words:
        many = encoder.merge_many([word, b"ab"], 32)[0]
        assert np.frombuffer(many, "<u4").tolist() == encoder.merge_one(word)


def test_long_texts_are_cut_between_pieces():
    text = TEXTS[6]
    parts = list(pieces.segments(text, 1000))
    assert len(parts) > 10 and "".join(parts) == text


def test_token_file_gives_single_tokens():
    ids = np.random.default_rng(1).integers(0, 70_000, 5000)
    ids[::3] %= 200
    out = io.BytesIO()
    token_files.write_codes(out, np.array([7]), np.array([0]), ids)
    found = token_files.TokenFile(out.getvalue())
    assert [found.token(i) for i in range(0, 5000, 37)] == ids[::37].tolist()
    for a, b in ((0, 5000), (511, 1025), (4999, 5000), (10, 10)):
        assert found.read(a, b).tolist() == ids[a:b].tolist()


def test_token_files_round_trip(spark):
    path = vocabulary_path(token_files.VOCABULARY)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    run = RunFolder(spark, "test")
    source = docs(spark).union(spark.createDataFrame([(None, "no id", "")], SCHEMA))
    files = run.table(token_files.write_token_files(source, run.files("ids"), path, file_ids=2000), "files")
    assert files.count() > 1
    rows = token_files.read_token_files(files, run.files("ids")).orderBy("start").collect()
    start = 0
    for row, text in zip(rows, ["no id", *TEXTS], strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = run.table(token_files.write_token_files(source.limit(0), run.files("none"), path), "no-files")
    assert token_files.read_token_files(empty, run.files("none")).count() == 0


def test_word_vocabulary_equals_the_library():
    path = vocabulary_path(packing.VOCABULARY)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    for text, packed in zip(TEXTS, library_coder(path, words=True).encode_all(iter(TEXTS)), strict=True):
        assert pieces.unpack(packed).tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_packing_fills_sequences_without_gaps(spark):
    capacity = packing.Capacity(tokens=64)
    texts = [*TEXTS, *(f"text number {i} " * (i % 9) for i in range(300))]
    frame = packing.pack_documents(spark, docs(spark, texts), vocabulary_path(packing.VOCABULARY), capacity).toPandas()
    for _, sequence in frame.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 64
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    for _, document in frame.sort_values("piece").groupby("doc_id"):
        assert (document.start == document.length.cumsum() - document.length).all()
        assert (document.length[:-1] == 64).all()
    assert frame.doc_id.nunique() == len(texts)
    assert frame.sequence_id.nunique() <= -(-frame.length.sum() // 64) + 2


def test_every_capacity_holds():
    for rule in ("norm", "dot"):
        capacity = packing.Capacity(tokens=100, documents=3, attention=5000, rule=rule)
        counts = {1: 50, 20: 30, 33: 11, 70: 4}
        sequences: dict[int, list[int]] = {}
        for length, _, copies, first, _, times in packing.plan_patterns(counts, capacity):
            for s in range(first, first + times):
                sequences.setdefault(s, []).extend([length] * copies)
        packed = [x for s in sequences.values() for x in s]
        assert {x: packed.count(x) for x in counts} == counts
        for s in sequences.values():
            assert sum(s) <= 100 and len(s) <= 3 and sum(x * x for x in s) <= 5000


def test_no_documents_give_no_pieces(spark):
    assert packing.pack_documents(spark, docs(spark).limit(0), os.path.join(vocabulary_path(packing.VOCABULARY))).count() == 0
