"""Remove runs of lines that already stood in an earlier document, or before in the same one.

The method is winnowing, on line hashes. A passage is the shortest run of
lines from some line on that has ``passage_words`` words. Of the passages in
every stretch of lines with ``sure_words`` words, the one with the lowest hash
is the stretch's fingerprint. So whenever a run of at least ``sure_words``
words in whole lines repeats, both places select the same fingerprint in it.
Each fingerprint is joined with its earliest place in the corpus, and the match
is extended line by line in both directions. The later run goes.

What follows a fingerprint at its earliest place may differ from what two later
documents share there. So every stretch is also looked up as a whole, and goes
wherever it isn't the first of its kind.

Only the hashes of lines are shuffled for this, and a fingerprint that very
many documents share is reduced to its earliest place before it travels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm import spans
from tributary.llm.tables import free_name, read_table, texts
from tributary.session import materialize

PASSAGE_WORDS, SURE_WORDS = 10, 20

_LINE_BREAKS = spans.byte_classes(b"\n")


def fingerprints(words: np.ndarray, hashes: np.ndarray, passage_words: int, sure_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First lines and hashes of the passages that winnowing selects in one document.

    ``words`` and ``hashes`` describe its lines that have words.
    """
    before = np.concatenate([[0], np.cumsum(words)])
    # Passage i is lines i to ends[i]; those that the document's end cuts short don't count.
    ends = np.searchsorted(before, before[:-1] + passage_words)
    ends = ends[ends <= len(words)]
    if not len(ends):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    passages = spans.hash_runs(hashes, np.arange(len(ends)), ends)
    chosen = set()
    for first, last in enumerate(np.searchsorted(before, before[:-1] + sure_words).tolist()):
        if last > len(words):
            break
        within = int(np.searchsorted(ends, last, "right"))
        chosen.add(first + int(np.argmin(passages[first:within])))
    at = np.array(sorted(chosen), np.int64)
    return at, passages[at]


def stretches(words: np.ndarray, sure_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end lines of the shortest runs with ``sure_words`` words, from each line on and up to each line.

    Long lines count alone and with a neighbour. So in any run of lines with
    enough words, each line, and each two neighbours, lie in a stretch inside it.
    """
    n = len(words)
    before = np.concatenate([[0], np.cumsum(words)])
    lines = np.arange(n)
    long = lines[words >= sure_words]
    ends = np.maximum(np.searchsorted(before, before[:-1] + sure_words), lines + 2)
    starts = np.minimum(np.searchsorted(before, before[1:] - sure_words, "right") - 1, lines - 1)
    onward, back = ends <= n, starts >= 0
    found = np.unique(np.concatenate([long * (n + 1) + long + 1, lines[onward] * (n + 1) + ends[onward],
                                      starts[back] * (n + 1) + lines[back] + 1]))
    return found // (n + 1), found % (n + 1)


def document_lines(documents: DataFrame, passage_words: int, sure_words: int) -> DataFrame:
    """doc_id, and for lines with words: numbers, hashes; and the selected passages' first lines and hashes.

    Then the hashes of all stretches, with the line numbers where they start and end.
    """
    def read(batches):
        for batch in batches:
            ids = batch["doc_id"]
            for row, end, data, bounds in spans.blocks(batch["text"]):
                starts, ends, first_line = spans.split(data, bounds, _LINE_BREAKS)
                word_starts, _, _ = spans.split(data, bounds, spans.WHITE_SPACE)
                words = np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, starts)
                hashes = spans.hash_runs(data, starts, ends)
                # Numbers count every line, blank ones too.
                breaks = np.flatnonzero(data == 10)
                number = np.searchsorted(breaks, starts)
                columns = [[], [], [], [], [], [], []]
                for i in range(end - row):
                    lines = slice(first_line[i], first_line[i + 1])
                    full = words[lines] > 0
                    h = hashes[lines][full]
                    at, found = fingerprints(words[lines][full], h, passage_words, sure_words)
                    numbers = number[lines][full] - np.searchsorted(breaks, bounds[i])
                    first, last = stretches(words[lines][full], sure_words)
                    for column, values in zip(columns, (numbers, h.view(np.int64), at, found.view(np.int64),
                                                        spans.hash_runs(h, first, last).view(np.int64),
                                                        numbers[first], numbers[last - 1] + 1), strict=True):
                        column.append(values)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, end - row), *(pa.array(c, pa.list_(pa.int64())) for c in columns)],
                    ["doc_id", "numbers", "hashes", "places", "prints", "stretches", "starts", "ends"])

    return texts(documents).where("doc_id is not null").mapInArrow(
        read, "doc_id long, numbers array<long>, hashes array<long>, places array<long>, prints array<long>, "
              "stretches array<long>, starts array<long>, ends array<long>")


def _extend(batches):
    """Longest equal runs of lines around each pair of places, as line numbers of the later document."""
    for batch in batches:
        ids, starts, ends = [], [], []
        for r in batch.to_pylist():
            mine, other, done = r["hashes"], r["earlier_hashes"], {}
            same = r["doc_id"] == r["earlier_id"]
            for place in sorted(r["matches"], key=lambda m: m["place"]):
                a, b = place["place"], place["earlier_place"]
                if a < done.get(a - b, 0):
                    continue
                low, shift = a, a - b
                while low > 0 and low > shift and mine[low - 1] == other[low - 1 - shift]:
                    low -= 1
                high = a
                while high < len(mine) and high - shift < len(other) and mine[high] == other[high - shift]:
                    high += 1
                if same:
                    low = max(low, shift)  # a text's first run doesn't go, even if it is its own continuation
                done[shift] = high
                if low < high:
                    ids.append(r["doc_id"])
                    starts.append(r["numbers"][low])
                    ends.append(r["numbers"][high - 1] + 1)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()),
                                          pa.array(ends, pa.int64())], ["doc_id", "start", "end"])


def _later(prints: DataFrame) -> DataFrame:
    """The rows whose print stood earlier, with its earliest place; ``prints`` has print, doc_id and place."""
    earliest = materialize(prints.groupBy("print").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
                           .where("n > 1").select("print", F.col("first.doc_id").alias("earlier_id"),
                                                  F.col("first.place").alias("earlier_place")))
    return prints.join(earliest, "print").where("doc_id != earlier_id or place != earlier_place")


def _joined(runs: DataFrame) -> DataFrame:
    """The runs of each document, those that overlap or touch as one."""
    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (runs.withColumn("opens", F.when(before >= F.col("start"), 0).otherwise(1))
            .withColumn("run", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("run"))


def repeated_lines(documents: DataFrame, passage_words: int = PASSAGE_WORDS, sure_words: int = SURE_WORDS) -> DataFrame:
    """doc_id, start and end (line numbers from 0) of runs that stood earlier."""
    lines = materialize(document_lines(documents, passage_words, sure_words))
    prints = lines.select("doc_id", F.explode(F.arrays_zip("prints", "places")).alias("at")).select(
        "doc_id", F.col("at.prints").alias("print"), F.col("at.places").alias("place"))
    later = materialize(_later(prints).groupBy("doc_id", "earlier_id").agg(
        F.collect_list(F.struct("place", "earlier_place")).alias("matches")))
    earlier = lines.select(F.col("doc_id").alias("earlier_id"), F.col("hashes").alias("earlier_hashes"))
    extended = (materialize(later.join(lines.select("doc_id", "numbers", "hashes"), "doc_id"))
                .join(earlier, "earlier_id").mapInArrow(_extend, "doc_id long, start long, end long"))
    whole = lines.select("doc_id", F.explode(F.arrays_zip("stretches", "starts", "ends")).alias("at")).select(
        "doc_id", F.col("at.stretches").alias("print"), F.col("at.starts").alias("place"), F.col("at.ends").alias("end"))
    return _joined(extended.unionByName(_later(whole).select("doc_id", F.col("place").alias("start"), "end")))


def without_repeated_lines(documents: DataFrame, passage_words: int = PASSAGE_WORDS,
                           sure_words: int = SURE_WORDS) -> DataFrame:
    """The documents with later repeats of runs of lines taken out of their texts.

    Earlier means in a document with a smaller doc_id, or before in the same
    one. Every repeated run of whole lines with at least ``sure_words`` words
    is found, and none with fewer than ``passage_words``; blank lines don't
    count, and those inside a run go with it. All columns stay as they are, but for text, and two more
    come: n_lines and n_removed. Null texts stay null, with no lines. Rows that
    repeat a doc_id with the same text count as one document; rows without
    doc_id stay whole.
    """
    runs, other = free_name(documents, "repeated_runs"), free_name(documents, "repeated_id")
    found = repeated_lines(documents, passage_words, sure_words).groupBy(F.col("doc_id").alias(other)).agg(
        F.collect_set(F.struct("start", "end")).alias(runs))
    lines = F.split(F.col("text"), "\n")
    kept = F.filter(lines, lambda line, i: ~F.exists(runs, lambda run: (i >= run["start"]) & (i < run["end"])))
    return (documents.join(found, F.col("doc_id") == F.col(other), "left")
            .withColumn("n_lines", F.when(F.length("text") > 0, F.size(lines)).otherwise(0))
            .withColumn("text", F.when(F.col(runs).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn("n_removed", F.when(F.col(runs).isNull(), 0).otherwise(
                F.col("n_lines") - F.when(F.length("text") > 0, F.size(lines)).otherwise(0)))
            .drop(runs, other))


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder without lines that stood earlier: doc_id, text, n_lines and n_removed."""
    return without_repeated_lines(texts(read_table(spark, folder, "documents")))
