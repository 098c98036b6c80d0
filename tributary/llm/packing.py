"""Pack documents into training sequences of fixed length.

Each document becomes token ids with an end token. One longer than a sequence
is cut into whole sequences, with the shorter piece first; no other document is
cut. The pieces are then packed into as few sequences as possible.

There are only ``capacity`` different piece lengths, so the packing is planned
on the number of pieces of each length, whatever the number of documents. The
plan first makes Martello and Toth's dominance reduction: where a piece alone,
or with one or two others, uses a sequence as well as any set with that piece
can, some best packing keeps these together, so they are fixed and leave the
problem. Best fit by falling length packs the rest. A plan line says "the pieces of length n ranked a to b go to
sequences s, s+1, ... at offset o"; ranks are made in slices, so a length that
a third of all pieces share is spread over many tasks.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.tables import read_table, texts
from tributary.session import materialize

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
# Words whose ids a task remembers before it starts afresh.
REMEMBERED = 120_000

# Pre-tokenisation of byte-level BPE vocabularies of this family.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _UnsafeCut(Exception):
    """A text has a run of white space that must not be cut at its spaces."""


class Encoder(dict):
    """Ids of a byte-level BPE tokenizer file, remembered word by word.

    A single space between two other characters always starts a new token, so
    texts are cut there and each distinct word is encoded once. As a mapping,
    it gives the ids of a word with the space before it.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        characters = _byte_characters()
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        ranks = {bytes(characters[c] for c in token): i
                 for token, i in tokenizer.get_vocab().items() if token not in self.special}
        self.encode = tiktoken.Encoding("documents", pat_str=_PATTERN, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self.parts = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def __missing__(self, word: str) -> bytes:
        if not word or word[0] in _WHITE_SPACE:
            raise _UnsafeCut
        ids = self._encode(" " + word)
        if len(self) > REMEMBERED:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return array("I", self.encode(text)).tobytes()

    def _plain(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            return self._encode(first) + b"".join(map(self.__getitem__, words))
        except _UnsafeCut:
            first, *words = _SPACE_INSIDE.split(text)
            return self._encode(first) + b"".join(map(self.__getitem__, words))

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if not any(s in text for s in self.special):
            return self._plain(text)
        return b"".join(self._plain(part) if part not in self.special else array("I", [self.special[part]]).tobytes()
                        for part in self.parts.split(text) if part)


# White space by any of the definitions in use, so that a cut is safe under each.
_WHITE_SPACE = {chr(c) for c in range(0x3001) if chr(c).isspace() or c in (0x180E, 0x200B)}
_SPACE_INSIDE = re.compile("(?<=[^{0}]) (?=[^{0}])".format("".join(map(re.escape, sorted(_WHITE_SPACE)))))


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in such vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                 end_token: int = END_TOKEN, with_ids: bool = False) -> DataFrame:
    """Documents as token ids with an end token, cut to at most ``capacity`` tokens.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit numbers)
    and, if ``with_ids``, ids. Only the first piece may be shorter than
    ``capacity``. A null or empty text is just the end token. The driver reads
    the tokenizer file.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    last = np.uint32(end_token).tobytes()

    def cut(batches):
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            rows, pieces, starts, lengths, sums, ids = [], [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                data = encoder.ids(text.as_py() or "") + last
                total = len(data) // 4
                start = 0
                end = total % capacity or min(total, capacity)
                piece = 0
                while start < total:
                    part = data[4 * start:4 * end]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(np.frombuffer(part, "<u4").astype(np.int32))
                    start, end, piece = end, end + capacity, piece + 1
            columns = [pc.take(batch["doc_id"], pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                       pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return texts(documents).mapInArrow(cut, schema)


def dominating_set(length: int, lengths: list[int], left: dict[int, int], capacity: int) -> list[int] | None:
    """The piece lengths, the given one first, that some best packing puts together, if that is certain.

    ``lengths`` are those with pieces left, sorted. A set is certain if the
    pieces of any other set with this length fit into the places of its pieces.
    """
    room = capacity - length

    def shortest(most: int, start: int = 0) -> list[int]:
        """So many of the shortest other pieces from a place in ``lengths`` on."""
        found: list[int] = []
        for n in lengths[start:start + most + 1]:
            found += [n] * min(most, left[n] - (n == length))
        return found[:most]

    def longest(most: int, used: tuple[int, ...] = ()) -> int:
        """The longest other piece of at most this length that isn't used, or 0."""
        at = bisect_right(lengths, most)
        while at and left[lengths[at - 1]] <= (lengths[at - 1] == length) + used.count(lengths[at - 1]):
            at -= 1
        return lengths[at - 1] if at else 0

    first = longest(room)
    if not first:
        return [length]
    few = shortest(3)
    if first == room or len(few) < 2 or sum(few[:2]) > room:
        return [length, first]
    if len(few) == 3 and sum(few) <= room:
        return None
    # At most two more pieces fit. The longest takes any one's place; the second must take any other's.
    second = longest(room - first, (first,))
    if not second:
        pairs = (n + longest(room - n, (n,)) for n in lengths[:bisect_right(lengths, first)] if left[n] > (n == length))
        return [length, first] if max(pairs) <= first else None
    longer = shortest(2, bisect_right(lengths, second))
    return [length, first, second] if len(longer) < 2 or sum(longer) > room else None


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int]]:
    """Where the pieces of each length go, given how many there are of each.

    Returns lines (length, first rank, first sequence, offset), sorted: the
    pieces of a length, ranked from 0, take successive sequences from a line's
    first sequence on, until the next line of that length starts.
    """
    left = {n: c for n, c in counts.items() if c}
    placed = dict.fromkeys(left, 0)
    lines: list[tuple[int, int, int, int]] = []
    sequences = 0

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        lines.append((length, placed[length], sequence, offset))
        placed[length] += count
        left[length] -= count

    # What is fixed leaves fewer ways for the others, so each round may make more sets certain.
    lengths, reduced = sorted(left), True
    while reduced:
        reduced = False
        for length in lengths[::-1]:
            while left[length] and (together := dominating_set(length, lengths, left, capacity)):
                count = min(left[n] // together.count(n) for n in together)
                offset = 0
                for n in together:
                    place(n, count, sequences, offset)
                    offset += n
                sequences += count
                lengths = [n for n in lengths if left[n]]
                reduced = True

    # Best fit by falling length. Sequences with equal room stay together as
    # (room, first sequence, count), sorted by room.
    open_sequences: list[tuple[int, int, int]] = []
    for length in sorted(left, reverse=True):
        while left[length]:
            at = bisect_left(open_sequences, (length, 0, 0))
            if at < len(open_sequences):
                room, first, count = open_sequences.pop(at)
                used = min(count, left[length])
                if used < count:
                    insort(open_sequences, (room, first + used, count - used))
            else:
                # As many of this length as a sequence takes share new ones.
                room, first = capacity, sequences
                used = -(-left[length] // (capacity // length))
                sequences += used
            place(length, used, first, capacity - room)
            if room > length:
                insort(open_sequences, (room - length, first, used))
    return sorted(lines)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a sequence_id and its offset there.

    ``pieces`` is what :func:`token_pieces` returns, with or without ids; it is
    written once and read again for each step. Every sequence is filled from
    offset 0 without gaps, and never beyond ``capacity``. Equal rows are packed
    each. No pieces give no rows.
    """
    spark = pieces.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = materialize(pieces)
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    counts = materialize(sliced.groupBy("length", "slice").count())
    by_length = {r["length"]: r["count"] for r in counts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    lines = np.array(plan_packing(by_length, capacity), np.int64).reshape(-1, 4)
    plan = spark.sparkContext.broadcast(lines)

    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_rank"))
    in_slice = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (sliced.withColumn("rank", F.row_number().over(in_slice) - 1)
              .join(firsts, ["length", "slice"])
              .withColumn("rank", F.col("rank") + F.col("first_rank"))
              .select(*pieces.columns, "rank"))

    def assign(batches):
        lengths, ranks, sequences, offsets = plan.value.T
        shift = 1 << 48
        keys = lengths * shift + ranks
        for batch in batches:
            rank = batch["rank"].to_numpy()
            line = np.searchsorted(keys, batch["length"].to_numpy() * shift + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequences[line] + rank - ranks[line]), pa.array(offsets[line])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return ranked.mapInArrow(assign, f"{kinds}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   end_token: int = END_TOKEN, with_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack the documents; see :func:`token_pieces` and :func:`pack`."""
    return pack(token_pieces(documents, tokenizer_path, capacity, end_token, with_ids), capacity)


def packing_job(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents of the folder packed into sequences of 1024 tokens."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path)
