"""Remove word sequences that already stood earlier in the corpus, wherever they start.

A window is ``window`` consecutive words of a document. Every window is
compared with every other one, exactly, by partitioning them as assemblers of
genomes do with k-mers: a window belongs to the bucket of its minimiser, the
lowest hash among its short word groups. Neighbouring windows mostly share the
minimiser, so they travel together as one string (a super-k-mer), and equal
windows always meet. In its bucket, sorting brings equal windows together; all
but the earliest are repeats. A byte comparison confirms each, and tells windows
apart that only share a hash.

Documents that many copies exist of don't overload a bucket: of equal strings
in a task, only the earliest travels, as the others are repeats already. What a
task sends to a bucket is one compressed block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import spans
from tributary.llm.tables import read_table, texts

WINDOW_WORDS = 20
GROUP_WORDS = 3
# Packed strings that a task gathers before it sends them off.
HELD_BYTES = 24_000_000
# Buckets for each shuffle partition, so that hashing spreads them evenly.
BUCKETS_EACH = 16

_BLOCK = "bucket long, texts binary, documents binary, starts binary, repeats boolean"
_BLOCK_ARROW = pa.schema([("bucket", pa.int64()), ("texts", pa.binary()), ("documents", pa.binary()),
                          ("starts", pa.binary()), ("repeats", pa.bool_())])
_RUNS = pa.schema([("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


def super_kmers(data: np.ndarray, bounds: np.ndarray, window: int, group: int = GROUP_WORDS):
    """Runs of neighbouring windows with one minimiser.

    Returns, for each run: row of its document, first word there, number of
    words, minimiser, and where its bytes start and end.
    """
    starts, ends, first = spans.split(data, bounds, spans.WHITE_SPACE)
    group = min(group, window)
    none = np.zeros(0, np.int64)
    if len(starts) < window:
        return none, none, none, none.astype(np.uint64), none, none
    words = spans.hash_runs(data, starts, ends)
    at = np.arange(len(words) - group + 1)
    lowest = spans.sliding_minimum(spans.hash_runs(words, at, at + group), window - group + 1)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    whole = row[:len(lowest)] == row[window - 1:]
    opens = whole.copy()
    opens[1:] &= ~whole[:-1] | (lowest[1:] != lowest[:-1])
    begin = np.flatnonzero(opens)
    # A run ends before the next one or before a window that would leave the document.
    closes = whole.copy()
    closes[:-1] &= ~whole[1:] | opens[1:]
    last = np.flatnonzero(closes) + window - 1
    return row[begin], begin - first[row[begin]], last - begin + 1, lowest[begin], starts[begin], ends[last]


def _packed(held: list[tuple], buckets: int) -> Iterator[pa.RecordBatch]:
    """Blocks for the buckets from (doc_id, start, words, minimiser, text) columns, and local repeats."""
    documents, starts, words, minimisers = (np.concatenate([h[i] for h in held]) for i in range(4))
    strings = [s for h in held for s in h[4]]
    bucket = (spans.mix(minimisers) % np.uint64(buckets)).astype(np.int64)
    earliest: dict[bytes, tuple[int, int]] = {}
    travels = np.zeros(len(strings), bool)
    for i in np.lexsort((starts, documents)).tolist():
        place = (documents[i], starts[i])
        travels[i] = earliest.setdefault(strings[i], place) == place
    repeats = np.flatnonzero(~travels)
    if len(repeats):
        # These need no bucket; any spreads them.
        yield pa.RecordBatch.from_pydict({
            "bucket": [int(bucket[repeats[0]])], "texts": [words[repeats].astype(np.int32).tobytes()],
            "documents": [documents[repeats].tobytes()], "starts": [starts[repeats].astype(np.int32).tobytes()],
            "repeats": [True]}, schema=_BLOCK_ARROW)
    order = np.flatnonzero(travels)
    order = order[np.argsort(bucket[order], kind="stable")]
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1)) if len(order) else []
    compress = zstandard.ZstdCompressor(level=3).compress
    rows = [(int(bucket[order[a]]), compress(b"\n".join([strings[i] for i in order[a:b].tolist()])),
             documents[order[a:b]].tobytes(), starts[order[a:b]].astype(np.int32).tobytes(), False)
            for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows, strict=True), _BLOCK_ARROW.types, strict=True)], schema=_BLOCK_ARROW)


def _runs(documents: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(documents, pa.int64()), pa.array(starts.astype(np.int32)),
                                       pa.array(ends.astype(np.int32))], schema=_RUNS)


def repeats_in_bucket(strings: bytes, documents: np.ndarray, starts: np.ndarray, window: int):
    """Runs of words, as (doc_id, start, end) arrays, covered by windows that also start earlier.

    ``strings`` holds one super-k-mer a line, from words ``starts`` of ``documents`` on.
    """
    data = np.frombuffer(strings, np.uint8)
    breaks = np.flatnonzero(data == 10)
    bounds = np.concatenate([[0], breaks, [len(data)]])
    word_starts, word_ends, first = spans.split(data, bounds, spans.WHITE_SPACE)
    hashes = spans.hash_runs(data, word_starts, word_ends)
    counts = np.diff(first) - window + 1
    string = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(string)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = first[string] + inside
    windows = spans.hash_runs(hashes, at, at + window)
    document, start = documents[string], starts[string] + inside
    while True:
        order = np.lexsort((start, document, windows))
        ordered = windows[order]
        opens = np.ones(len(order), bool)
        opens[1:] = ordered[1:] != ordered[:-1]
        earliest = order[np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))]
        same = np.empty(len(order), np.int64)
        same[order] = earliest
        again = np.flatnonzero((document[same] != document) | (start[same] != start))
        if not len(again):
            return document[again], start[again], start[again]
        # Neighbouring repeats of neighbouring windows are compared with the earlier text in one piece.
        joins = np.zeros(len(again), bool)
        joins[1:] = ((np.diff(again) == 1) & (np.diff(same[again]) == 1) & (np.diff(string[again]) == 0)
                     & (np.diff(string[same[again]]) == 0))
        begin = np.flatnonzero(~joins)
        last = np.append(begin[1:], len(again)) - 1
        a, b = again[begin], again[last]
        places = zip(word_starts[at[a]].tolist(), word_ends[at[b] + window - 1].tolist(),
                     word_starts[at[same[a]]].tolist(), word_ends[at[same[b]] + window - 1].tolist(), strict=True)
        differ = np.array([strings[i:j].split() != strings[k:m].split() for i, j, k, m in places])
        if not differ.any():
            return document[a], start[a], start[b] + window
        # Different windows have one hash: number all windows with such a hash by their words instead.
        unclear = np.isin(windows, windows[again[np.repeat(differ, last - begin + 1)]])
        windows = np.unique(windows, return_inverse=True)[1]
        numbers: dict[tuple[bytes, ...], int] = {}
        for i in np.flatnonzero(unclear).tolist():
            words = tuple(strings[word_starts[at[i]]:word_ends[at[i] + window - 1]].split())
            windows[i] = len(windows) + numbers.setdefault(words, len(numbers))


def repeated_runs(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, start and end (word positions) of runs covered by repeated windows; runs may overlap."""
    spark = documents.sparkSession
    buckets = BUCKETS_EACH * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches):
        held, size = [], 0
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for row, end, data, bounds in spans.blocks(batch["text"]):
                rows, starts, words, minimisers, begin, finish = super_kmers(data, bounds, window)
                text = np.where(spans.WHITE_SPACE[data] == 0, np.uint8(32), data).tobytes()
                strings = [text[a:b] for a, b in zip(begin.tolist(), finish.tolist(), strict=True)]
                held.append((ids[row:end][rows], starts, words, minimisers, strings))
                size += int((finish - begin).sum())
                if size > HELD_BYTES:
                    yield from _packed(held, buckets)
                    held, size = [], 0
        if held:
            yield from _packed(held, buckets)

    def compare(table: pa.Table) -> pa.Table:
        ready, strings, documents, starts = [], [], [], []
        for block in table.to_pylist():
            d, s = np.frombuffer(block["documents"], np.int64), np.frombuffer(block["starts"], np.int32)
            if block["repeats"]:
                ready.append(_runs(d, s, s + np.frombuffer(block["texts"], np.int32)))
            else:
                strings.append(zstandard.ZstdDecompressor().decompress(block["texts"]))
                documents.append(d)
                starts.append(s)
        if strings:
            ready.append(_runs(*repeats_in_bucket(b"\n".join(strings), np.concatenate(documents),
                                                  np.concatenate(starts).astype(np.int64), window)))
        return pa.Table.from_batches(ready, _RUNS)

    return (texts(documents).where("doc_id is not null").mapInArrow(pack, _BLOCK)
            .groupBy("bucket").applyInArrow(compare, "doc_id long, start int, end int"))


def with_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, text and runs (array of start, end) of words that a repeated window covers."""
    runs = repeated_runs(documents, window).groupBy(F.col("doc_id").alias("repeated_id")).agg(
        F.collect_list(F.struct("start", "end")).alias("runs"))
    return texts(documents).join(runs, F.col("doc_id") == F.col("repeated_id"), "left").drop("repeated_id")


def without_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every document's words without those that stood earlier in a window of equal words.

    Earlier means in a document with a smaller doc_id, or before in the same
    one; windows are judged on the texts as given. Returns doc_id, n_words,
    n_removed and kept (the words left, joined by spaces). Null texts have no
    words. Rows that repeat a doc_id with the same text count as one document,
    and each gets its result; rows without doc_id are kept whole.
    """
    def cut(batches):
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, runs in zip(batch["text"], batch["runs"], strict=True):
                words = (text.as_py() or "").encode("utf-8", "replace").split()
                counts.append(len(words))
                runs = runs.as_py()
                if runs:
                    stays = np.ones(len(words), bool)
                    for run in runs:
                        stays[run["start"]:run["end"]] = False
                    words = [words[i] for i in np.flatnonzero(stays).tolist()]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return with_repeats(documents, window).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def substring_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document of the folder, and a checksum of those kept."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
