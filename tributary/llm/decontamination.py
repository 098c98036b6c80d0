"""Find benchmark passages in documents with Wu-Manber multi-pattern search.

Every run of ``window`` consecutive words of a benchmark item is a pattern. A
pattern is looked for at its last two words: a shift table says how far the
scan may move on when a pair of document words ends no pattern, which is up to
``window - 1`` words, so most words are never looked at. Where a pair does end
a pattern, the patterns with that ending are compared with the document.

The benchmark is sent to the tasks in parts of bounded size, one pass over the
documents for each part; documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.tables import free_name, read_table, texts

WINDOW_WORDS = 13
# A benchmark with more text than this is searched for in several passes.
PART_BYTES = 4_000_000

# Lower-cases A-Z and blanks everything in ASCII that is no letter or digit.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class PatternSearch:
    """Wu-Manber tables for patterns of one length, in words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shifts: dict[bytes, int] = {}
        self.endings: dict[bytes, dict[bytes, list[str]]] = defaultdict(dict)

    def add(self, pattern: list[bytes], item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block = b" ".join(pattern[end - self.block:end])
            self.shifts[block] = min(self.length - end, self.shifts.get(block, self.length))
        items = self.endings[block].setdefault(b" ".join(pattern), [])
        if item is not None and item not in items[-1:]:
            items.append(item)

    def find(self, text: list[bytes]) -> Iterator[tuple[int, int, list[str]]]:
        """(start, end, items) of each occurrence, by rising start."""
        length, two, shifts = self.length, self.block == 2, self.shifts
        furthest = length - self.block + 1
        end, last = length, len(text)
        while end <= last:
            block = text[end - 2] + b" " + text[end - 1] if two else text[end - 1]
            shift = shifts.get(block, furthest)
            if not shift:
                items = self.endings[block].get(b" ".join(text[end - length:end]))
                if items is not None:
                    yield end - length, end, items
                shift = 1
            end += shift


def build_searches(items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> list[PatternSearch]:
    """One search for each pattern length: ``window``, and those of shorter items."""
    searches: dict[int, PatternSearch] = {}
    for item, text in items:
        found = words(text)
        length = min(window, len(found))
        if length:
            search = searches.setdefault(length, PatternSearch(length))
            for start in range(len(found) - length + 1):
                search.add(found[start:start + length], item)
    return list(searches.values())


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


_SCHEMA = "doc_id long, text string, n_words long, hits array<struct<start: int, end: int>>, items array<string>"
_HITS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                   part_bytes: int = PART_BYTES) -> DataFrame:
    """Where benchmark windows occur in each document.

    ``benchmark`` has item_id and text. Returns, for each row of documents,
    doc_id, text, n_words, hits (spans of words covered by occurrences, as
    [start, end) word positions, merged) and items (item_ids with an
    occurrence, as text, sorted). An item of fewer words than ``window`` is
    one pattern. Null or wordless texts have no words, patterns or hits; an
    item without an item_id still causes hits but isn't listed; rows repeated
    in either table change nothing for others.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    found = texts(documents).withColumns({
        "n_words": F.lit(0).cast("long"),
        "hits": F.array().cast("array<struct<start: int, end: int>>"),
        "items": F.array().cast("array<string>")})
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        searches = spark.sparkContext.broadcast(build_searches([tuple(r) for r in mine.collect()], window))
        found = found.mapInArrow(_searcher(searches), _SCHEMA)
    return found


def _searcher(searches):
    def search(batches):
        for batch in batches:
            counts, hits, items = [], [], []
            for text, old_hits, old_items in zip(batch["text"], batch["hits"].to_pylist(), batch["items"].to_pylist(),
                                                 strict=True):
                found = words(text.as_py())
                spans = [(h["start"], h["end"]) for h in old_hits]
                names = set(old_items)
                for s in searches.value:
                    for start, end, of in s.find(found):
                        spans.append((start, end))
                        names.update(of)
                counts.append(len(found))
                hits.append([{"start": a, "end": b} for a, b in _merged(spans)] if spans else [])
                items.append(sorted(names))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"], pa.array(counts, pa.int64()), pa.array(hits, _HITS),
                 pa.array(items, pa.list_(pa.string()))], ["doc_id", "text", "n_words", "hits", "items"])
    return search


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                         one_in: int = 20) -> DataFrame:
    """How much of each document is benchmark text.

    Returns doc_id, n_words, n_hit (words inside an occurrence), n_items,
    items_sha256 (of the comma-joined sorted item_ids) and contaminated: some
    word is hit, and at least one word in ``one_in``.
    """
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    return benchmark_hits(documents, benchmark, window).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "items").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))).alias("contaminated"))


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                         one_in: int = 20) -> DataFrame:
    """The documents that :func:`contamination_report` doesn't call contaminated, unchanged."""
    report = contamination_report(documents, benchmark, window, one_in).where("contaminated")
    bad = free_name(documents, "contaminated_id")
    return documents.join(report.select(F.col("doc_id").alias(bad)).distinct(),
                          documents["doc_id"] == F.col(bad), "left_anti")


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document of the folder by its benchmark table."""
    return contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
