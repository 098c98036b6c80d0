"""Exact token counts of every prefix of a text, under a SentencePiece BPE model.

A BPE encoding has a useful property: cut it at any token boundary, and the
left part is the encoding of the text up to there. So the encoding of a prefix
ends in one token t, and what stands before t is the encoding of a shorter
prefix. The count of a prefix is therefore one more than the count of that
shorter prefix, and t is the one vocabulary entry ending there that the
previous last token tolerates as a neighbour. This gives all prefix counts of a
text in one pass, which then answer "how many tokens are the first n
characters?" and "where must I cut for a budget of b tokens?" without encoding
again.

Tokens of the models meant here never reach over a space into the next word, so
words are counted apart and remembered within a task.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.tables import read_table, texts

# Words and prefixes remembered by a task before it starts afresh.
REMEMBERED = 200_000
# Prefix counts that a task gathers before it hands them on, so that long texts don't pile up.
HANDED_ON = 4_000_000
_SPACE = "▁"


class PrefixCounter:
    """Token counts of every prefix of a text, for one SentencePiece BPE model."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in ids
                  if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        if any(_SPACE in p.lstrip(_SPACE) or "\n" in p for p in pieces):
            raise ValueError("tokens of this model reach over spaces or line ends")
        self.endings = ahocorasick.Automaton()
        for piece in pieces:
            self.endings.add_word(piece, piece)
        self.endings.make_automaton()
        # Marks that no token joins to a letter before them also end a word.
        marks = "".join(m for m in ".,;:!?" if not any(re.search(rf"[^\W\d_]\{m}", p) for p in pieces))
        self.pattern = re.compile(f"{_SPACE}*(?:[^\\W\\d_]+(?=[{marks}\n])|[^{_SPACE}\n]+)|{_SPACE}+|\n")
        self.neighbours: dict[str, dict[str, bool]] = defaultdict(dict)
        self.known_neighbours = 0
        self.words: dict[str, tuple[bytes, int]] = {}

    def _encode(self, text: str) -> list[int]:
        """Tokens of a text that stands inside another one."""
        # The line end keeps the space that the model puts first away from the text.
        return self.model.encode("\n" + text.replace(_SPACE, " "))[2:]

    def _tolerates(self, left: str, right: str) -> bool:
        """Whether the encoding of left + right is these two tokens."""
        out = self._encode(left + right)
        answer = len(out) == 2 and self.model.id_to_piece(out[0]) == left
        self.known_neighbours += 1
        if self.known_neighbours > 2 * REMEMBERED:
            self.neighbours.clear()
            self.known_neighbours = 0
        self.neighbours[left][right] = answer
        return answer

    def _count(self, word: str) -> list[int]:
        """Counts after each character, from the counts and last tokens before it."""
        neighbours = self.neighbours
        counts = [0] * (len(word) + 1)
        lasts: list[str | None] = [None] * (len(word) + 1)
        done = 0

        for at, piece in self.endings.iter(word):
            end = at + 1
            if end <= done:
                continue
            for i in range(done, at):
                # A character that the model lacks becomes its UTF-8 bytes; nothing merges with those.
                counts[i + 1] = counts[i] + len(word[i].encode())
            start = end - len(piece)
            last = lasts[start]
            if last is None or (known := neighbours[last].get(piece)) or (
                    known is None and self._tolerates(last, piece)):
                counts[end] = counts[start] + 1
                lasts[end] = piece
                done = end
        for i in range(done, len(word)):
            counts[i + 1] = counts[i] + len(word[i].encode())
        return counts[1:]

    def word(self, word: str) -> tuple[bytes, int]:
        """Counts after each character of a word with its leading spaces, as 32-bit numbers, and the last of them."""
        known = self.words.get(word)
        if known is None:
            if len(self.words) > REMEMBERED:
                self.words.clear()
            if word[:2] == _SPACE * 2:
                # Runs of spaces merge by rules of their own, so the model counts these.
                counts = [len(self._encode(word[:end])) for end in range(1, len(word) + 1)]
            else:
                counts = self._count(word)
            known = self.words[word] = np.array(counts, np.int32).tobytes(), counts[-1]
        return known

    def _words(self, text: str) -> list[str]:
        return self.pattern.findall(_SPACE + text.replace(" ", _SPACE)) if text else []

    def prefix_counts(self, text: str) -> np.ndarray:
        """Tokens of text[:1], text[:2] and so on up to the whole text."""
        words = self._words(text)
        if not words:
            return np.zeros(0, np.int32)
        known = self.words
        inside, totals = zip(*[known.get(w) or self.word(w) for w in words], strict=True)
        before = np.cumsum((0, *totals[:-1]), dtype=np.int32)
        counts = np.frombuffer(b"".join(inside), np.int32) + np.repeat(before, list(map(len, words)))
        return counts[1:]  # without the space that the model puts first


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def prefix_token_counts(documents: DataFrame, model_path: str) -> DataFrame:
    """Token counts of every document, under the SentencePiece model at ``model_path``.

    Returns doc_id, n_bytes (UTF-8), n_tokens and prefix_tokens: an array whose
    n-th entry is the token count of the first n characters. Counts are those of the library without begin or end tokens. A
    null text is empty: no bytes, no tokens and no prefixes. Repeated rows are
    counted each. The driver reads the model file.
    """
    spark = documents.sparkSession
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def count(batches):
        counter = _counter(model.value)

        def rows(ids, sizes, counts):
            ends = np.cumsum([0, *map(len, counts)], dtype=np.int32)
            return pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array([int(c[-1]) if len(c) else 0 for c in counts], pa.int64()),
                 pa.ListArray.from_arrays(ends, np.concatenate(counts))],
                ["doc_id", "n_bytes", "n_tokens", "prefix_tokens"])

        for batch in batches:
            start, gathered, counts, sizes = 0, 0, [], []
            for at, text in enumerate(batch["text"], 1):
                text = text.as_py() or ""
                sizes.append(len(text.encode()))
                counts.append(counter.prefix_counts(text))
                gathered += len(text)
                if gathered >= HANDED_ON or at == batch.num_rows:
                    yield rows(batch["doc_id"].slice(start, at - start), sizes, counts)
                    start, gathered, counts, sizes = at, 0, [], []

    return texts(documents).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, prefix_tokens array<int>")


def characters_within(budget: int, prefix_tokens: Column | str = "prefix_tokens") -> Column:
    """Most characters that can be kept with at most ``budget`` tokens."""
    positions = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(positions), F.lit(0))


def token_counts_job(spark: SparkSession, folder: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, whether it has over ``limit`` tokens, and how many characters fit in those.

    All of it is read off the documents' prefix counts."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = prefix_token_counts(read_table(spark, folder, "documents"), model_path)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"),
                         characters_within(limit).alias("characters_within_limit"))
