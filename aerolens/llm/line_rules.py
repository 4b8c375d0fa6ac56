"""Quality rules that clean a text line by line before judging the document.

Every line with words passes or fails by itself.  It fails as

* *navigation*, if separators make up a good part of its words;
* *symbols*, if markup and currency signs make up a good part of its characters;
* *shouting*, if it is a longer line wholly in capitals;
* *repetition*, if few different words fill a longer line, or many words stand twice in a row;
* *run-on*, if a very long line has no punctuation of any script;
* *boilerplate*, if it is a short line with a phrase of site furniture.

Failed lines are removed.  A document that loses more than a given share of its
words is rejected, as is one that fails the base limits on length and repetition.
"""

from __future__ import annotations

import operator
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.sources.tables import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SEPARATORS = frozenset("| > » › • · / \\ - :: >> || ←  →".encode().split())
#: Phrases of site furniture in English, German, French and Spanish, in lower case.
BOILERPLATE = re.compile(
    r"(?<!\w)(?:accept (?:all )?cookies|uses? cookies|cookie policy|privacy policy|terms of (?:use|service)|"
    "enable javascript|click here|read more|sign up|log ?in|subscribe(?: to)?|share (?:this|on)|follow us|"
    "back to top|skip to (?:main )?content|all rights reserved|"
    "(?:alle )?cookies akzeptieren|verwendet cookies|datenschutz(?:erklärung)?|nutzungsbedingungen|impressum|hier klicken|"
    "mehr lesen|weiterlesen|jetzt anmelden|folgen sie uns|nach oben|zum inhalt(?: springen)?|alle rechte vorbehalten|"
    "accepter (?:tous )?les cookies|utilise des cookies|politique de confidentialité|mentions légales|cliquez ici|"
    "lire la suite|en savoir plus|s'inscrire|se connecter|suivez-nous|haut de page|aller au contenu|tous droits réservés|"
    "aceptar (?:todas )?las cookies|utiliza cookies|política de (?:privacidad|cookies)|aviso legal|haga clic aquí|"
    r"leer más|iniciar sesión|regístrate|síguenos|volver arriba|ir al contenido|todos los derechos reservados)(?!\w)"
)

COLUMNS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, kept_words long, cleaned string"
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the document's verdict."""

    max_separators: float = 0.2
    max_symbols: float = 0.08
    long_line: int = 8
    min_variety: float = 0.3
    max_doubled: float = 0.25
    run_on_words: int = 60
    boilerplate_words: int = 12
    min_boilerplate: float = 0.5
    max_loss: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20

    def passes(self, line: str, words: list[bytes]) -> bool:
        """Whether a line stays; ``words`` are its words as UTF-8."""
        n = len(words)
        chars = sum(map(len, words))
        if n > 1 and sum(w in SEPARATORS for w in words) >= self.max_separators * n:
            return False
        if sum(map(line.count, SYMBOLS)) > self.max_symbols * chars:
            return False
        if n >= self.long_line:
            # A long line repeats common words anyway, so it needs no more variety than a hundred words do.
            if line.isupper() or len(set(words)) < self.min_variety * min(n, 100):
                return False
            if sum(map(operator.eq, words, words[1:])) > self.max_doubled * n:
                return False
            if n >= self.run_on_words and not any(unicodedata.category(c).startswith("P") for c in set(line)):
                return False
        # A sentence may well mention such a phrase; furniture consists of little else.
        found = sum(len(phrase.split()) for phrase in BOILERPLATE.findall(line.lower())) if n <= self.boilerplate_words else 0
        return not found or found < self.min_boilerplate * n

    def clean(self, text: str) -> tuple[str, int]:
        """The text without failed lines, and its number of words; wordless lines stay."""
        kept, words_left = [], 0
        for line in text.split("\n"):
            words = line.encode().split()
            if not words or self.passes(line, words):
                kept.append(line)
                words_left += len(words)
        return "\n".join(kept), words_left


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = last = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + width - max(i, last)
            last = i + width
    return covered


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and words in repeated windows."""
    words = text.encode().split()  # bytes split at ASCII white space only
    seen: set[str] = set()
    duplicates = 0
    for line in text.split("\n"):
        if line in seen:
            duplicates += bool(line.strip(WHITE_SPACE))
        seen.add(line)
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        duplicates,
        repeated_words(words),
    )


def judge_documents(docs: DataFrame, rules: LineRules = LineRules(), keep_text: bool = True) -> DataFrame:
    """Counts, verdict and cleaned text of every document.

    One row per input row.  A null or empty text has no words and is rejected.
    ``cleaned`` is null for rejected documents and without ``keep_text``.  Columns
    other than ``doc_id`` and ``text`` are ignored.
    """

    def judged(text: str) -> tuple:
        counts = base_counts(text)
        words, repeated = counts[0], counts[4]
        failed = words < rules.min_words or 100 * repeated > rules.max_repeat_percent * words
        if failed:
            return (*counts, True, False, 0, None)
        cleaned, left = rules.clean(text)
        kept = left >= (1 - rules.max_loss) * words
        return (*counts, False, kept, left, cleaned if kept and keep_text else None)

    types = [pa.int64()] * 5 + [pa.bool_(), pa.bool_(), pa.int64(), pa.string()]
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judged(t.as_py() or "") for t in batch.column("text")]
            columns = zip(*rows) if rows else [[] for _ in types]
            arrays = [pa.array(list(c), kind) for c, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names)

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, COLUMNS)


def keep_good_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, with their text cleaned and all columns of the input."""
    schema = docs.schema
    at = schema.names.index("text")
    chars = schema.names.index("n_chars") if "n_chars" in schema.names else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, texts = [], []
            for i, text in enumerate(batch.column(at).to_pylist()):
                text = text or ""
                words, _, _, _, repeated = base_counts(text)
                if words < rules.min_words or 100 * repeated > rules.max_repeat_percent * words:
                    continue
                cleaned, left = rules.clean(text)
                if left >= (1 - rules.max_loss) * words:
                    keep.append(i)
                    texts.append(cleaned)
            kept = batch.take(pa.array(keep, pa.int64()))
            columns = list(kept.columns)
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            if chars is not None:
                columns[chars] = pa.array(list(map(len, texts)), batch.schema.field(chars).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by the line rules."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return judge_documents(docs, keep_text=False).drop("cleaned")
