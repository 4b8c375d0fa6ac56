"""Exact token counts of a text and of every prefix of it, without encoding again.

A SentencePiece BPE model joins neighbouring symbols in order of their score.  A row of
tokens is the model's result exactly if every two neighbours in it are, so a prefix's
last token decides the rest: it must go with the last token of what comes before it.
That gives a dynamic program over prefixes, where each one's count is the count before
its last token plus one.

No token holds letters and other characters, or a space after anything else.  So a text
falls into words and runs of other characters, each with the spaces before it.  The
program of each runs once per process, and a prefix of the text is some whole words and
a prefix of the next.  How many tokens the first n
characters take, and how many characters fit a budget, are then sums and look-ups.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.vocabularies import vocabulary_path
from aerolens.sources.tables import table_path

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SPACE = "▁"
#: Letters or other characters, with the spaces before them.
WORDS = re.compile(r" *(?:[^\W\d_¹²³]+|(?:[^\w ]|[\d_¹²³])+)| +")
_MIXED = re.compile(r"[^\W\d_¹²³][\W\d_¹²³]|[\W\d_¹²³][^\W\d_¹²³]")


_NO_STEPS = [(0.0, "", "")]


class Remembered(dict):
    """A function's results by argument, up to a bound."""

    def __init__(self, function: Callable, limit: int = 1_000_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key: object) -> object:
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value


class PieceScores:
    """The pieces of a BPE model, and which of them may stand side by side."""

    def __init__(self, ranks: dict[str, float]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=1)
        self.steps = Remembered(self.merges)
        self.fitting = Remembered(self.fits)

    def merges(self, token: str) -> list[tuple[float, str, str]] | None:
        """How a token is joined from its characters: each merge's rank, then the parts at both ends after it.

        The best pair is joined first, the leftmost on a tie.  None if that gives several tokens.
        """
        parts, ranks = list(token), self.ranks
        steps = [(0.0, parts[0], parts[-1])]
        while len(parts) > 1:
            found = [(ranks[pair], i) for i, pair in enumerate(map("".join, zip(parts, parts[1:]))) if pair in ranks]
            if not found:
                return None
            rank, i = min(found)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            steps.append((rank, parts[0], parts[-1]))
        return steps

    def fits(self, pair: tuple[str, str]) -> bool:
        """Whether the model leaves the two tokens as they are when they are neighbours.

        Both are joined side by side, the better merge first; at no time may the parts
        that meet between them be the best pair.  An empty left one merges with nothing.
        """
        left, right = pair
        before, after = self.steps[left] if left else _NO_STEPS, self.steps[right]
        if before is None or after is None:
            return False
        i = j = 0
        while True:
            own = before[i + 1][0] if i + 1 < len(before) else inf
            other = after[j + 1][0] if j + 1 < len(after) else inf
            across = self.ranks.get(before[i][2] + after[j][1], inf) if left else inf
            if across < own and across <= other and across < inf:
                return False
            if own == other == inf:
                return True
            if own <= other:
                i += 1
            else:
                j += 1

    def prefix_counts(self, word: str) -> list[int]:
        """Tokens of the first 0, 1, 2 ... characters of a word.

        A character that is no piece takes one token for each of its UTF-8 bytes.
        """
        ranks, fitting = self.ranks, self.fitting
        counts, last, start = [0], [""], 0
        for end in range(1, len(word) + 1):
            # Only one last token fits.  Mostly it is the one before, longer by a character, or a short one.
            first = max(0, end - self.longest)
            for start in chain(range(max(start, first), end), range(start - 1, first - 1, -1)):
                token = word[start:end]
                if token in ranks and fitting[last[start], token]:
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
            else:
                counts.append(counts[-1] + len(word[end - 1].encode()))
                last.append("")  # nothing merges with it, as with the start of a word
                start = end
        return counts


class TokenCounter(Remembered):
    """Token counts of words, each given with the spaces before it."""

    def __init__(self, scores: PieceScores, limit: int = 1_000_000):
        super().__init__(lambda word: self.prefixes(word)[-1], limit)
        self.scores = scores

    def prefixes(self, word: str) -> list[int]:
        return self.scores.prefix_counts(word.replace(" ", SPACE))

    def words(self, text: str) -> list[str]:
        """The words of a text; the model puts a space before it and takes its own space mark for one."""
        return WORDS.findall(" " + text.replace(SPACE, " ")) if text else []

    def index(self, text: str) -> PrefixIndex:
        return PrefixIndex(self, text)


class PrefixIndex:
    """Answers how many tokens the prefixes of one text take."""

    def __init__(self, counter: TokenCounter, text: str):
        self.counter = counter
        self.words = counter.words(text)
        self.counts = list(map(counter.__getitem__, self.words))
        self.total = sum(self.counts)
        self._sums: tuple[list[int], list[int]] | None = None

    def _starts(self) -> tuple[list[int], list[int]]:
        """Characters (with the space put before the text) and tokens before every word."""
        if self._sums is None:
            self._sums = [0, *accumulate(map(len, self.words))], [0, *accumulate(self.counts)]
        return self._sums

    def tokens_of_first(self, characters: int) -> int:
        """Tokens of the text's first so many characters, taken as a text of their own."""
        if characters <= 0 or not self.words:
            return 0
        lengths, tokens = self._starts()
        if characters + 1 >= lengths[-1]:
            return self.total
        word = bisect_left(lengths, characters + 1) - 1
        return tokens[word] + self.counter.prefixes(self.words[word])[characters + 1 - lengths[word]]

    def characters_within(self, budget: int) -> int:
        """The longest prefix, in characters, that takes at most ``budget`` tokens."""
        lengths, tokens = self._starts()
        if self.total <= budget:
            return max(0, lengths[-1] - 1)
        word = bisect_left(tokens, budget) - 1  # the last word before which a token is left
        if word < 0:
            return 0
        left = budget - tokens[word]
        inside = self.counter.prefixes(self.words[word])
        return max(0, lengths[word] + max(i for i, n in enumerate(inside) if n <= left) - 1)


@lru_cache(maxsize=2)
def model_counter(path: str) -> TokenCounter:
    """The counter of a SentencePiece BPE model file, once per process.

    The model must keep white space as it is, put a space before the text and encode
    unknown characters as bytes; other models are refused.
    """
    from sentencepiece import sentencepiece_model_pb2 as model_file

    model = model_file.ModelProto()
    with open(path, "rb") as data:
        model.ParseFromString(data.read())
    rules, trainer = model.normalizer_spec, model.trainer_spec
    normal = {p.piece: -p.score for p in model.pieces if p.type == p.NORMAL}
    usable = (
        trainer.model_type == trainer.BPE
        and trainer.byte_fallback
        and rules.add_dummy_prefix
        and rules.escape_whitespaces
        and not rules.remove_extra_whitespaces
        and not rules.precompiled_charsmap
        and not any(p.type in (p.USER_DEFINED, p.UNUSED) for p in model.pieces)
        and not any(SPACE in piece.lstrip(SPACE) or _MIXED.search(piece.lstrip(SPACE)) for piece in normal)
    )
    if not usable:
        raise ValueError(f"{path} is not a BPE model with byte fallback, unchanged white space and pieces of one kind")
    return TokenCounter(PieceScores(normal))


def count_tokens(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Token counts of every whole text and where a limit would cut it.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more than
    ``limit`` tokens) and ``fitting_chars``, the characters of the longest prefix within
    the limit.  One row per input row, repeated rows included; null and empty texts
    have no tokens.  Other columns are ignored; no documents give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = model_counter(model_path)
        for batch in batches:
            totals, fitting = [], []
            for text in batch.column("text"):
                index = counter.index(text.as_py() or "")
                totals.append(index.total)
                fitting.append(index.characters_within(limit) if index.total > limit else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "n_bytes", "n_chars")), pa.array(totals, pa.int64()), pa.array(fitting, pa.int64())],
                ["doc_id", "n_bytes", "n_chars", "n_tokens", "cut"],
            )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    source = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.length(text).cast("long").alias("n_chars"),
        text.alias("text"),
    )
    counted = source.mapInArrow(run, "doc_id long, n_bytes long, n_chars long, n_tokens long, cut long")
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        F.coalesce("cut", "n_chars").alias("fitting_chars"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed 4096 tokens."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return count_tokens(docs, vocabulary_path(MODEL))
