"""Compare the vocabularies of a corpus's sources, language by language.

Each task folds its documents into stripes: for every term of a language, the
number of documents that hold it and its occurrences by source. A task that
holds many stripes writes them out and starts anew. Stripes of one term are
then brought together; those of rare terms are dropped, the others merged as they pass by.
One pass over the merged stripes gives all divergences between sources, and
between each source and its language.

Probabilities are whole billionths, from counts with a constant added, and all
sums are whole numbers, so results don't depend on how the rows lie.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.tables import pieces, read_table, small_batches
from tributary.session import materialize

LEAST_DOCUMENTS, ADDED_COUNT, TOP_TERMS = 30, 5, 50
# Counts that a task holds before it writes its stripes out.
COUNTS_HELD = 500_000
# Sums of source pairs, and probabilities, that a task holds at a time.
CELLS_HELD = 2_000_000

# Terms are runs of ASCII letters and of all characters outside ASCII.
_TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_NOT_TERM = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")

_STRIPE = "lang string, term string, documents long, sources array<string>, counts array<long>"


def _stripe_batch(stripes: list[tuple]) -> pa.RecordBatch:
    """Rows of (lang, term, documents, {source: count})."""
    return pa.RecordBatch.from_arrays(
        [pa.array([s[0] for s in stripes], pa.string()), pa.array([s[1] for s in stripes], pa.string()),
         pa.array([s[2] for s in stripes], pa.int64()), pa.array([list(s[3]) for s in stripes], pa.list_(pa.string())),
         pa.array([list(s[3].values()) for s in stripes], pa.list_(pa.int64()))],
        ["lang", "term", "documents", "sources", "counts"])


def _in_batches(stripes, rows: int = 10_000):
    """The stripes as record batches."""
    held = []
    for stripe in stripes:
        held.append(stripe)
        if len(held) == rows:
            yield _stripe_batch(held)
            held = []
    yield _stripe_batch(held)


def term_stripes(documents: DataFrame, counts_held: int = COUNTS_HELD) -> DataFrame:
    """Stripes of each task's documents; a term may have several."""
    def written(stripes):
        return _in_batches((lang, term.decode(), found.pop(None), found) for (lang, term), found in stripes.items())

    def fold(batches):
        # The key None counts the documents that hold the term.
        stripes, held = defaultdict(dict), 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(),
                                          batch["text"].cast(pa.binary()).to_pylist()):
                terms = Counter()
                for piece in pieces(text.lower(), _NOT_TERM):
                    terms.update(_TERM.findall(piece))
                for term, n in terms.items():
                    found = stripes[lang, term]
                    found[None] = found.get(None, 0) + 1
                    if source in found:
                        found[source] += n
                    else:
                        found[source] = n
                        held += 1
                if held >= counts_held:
                    yield from written(stripes)
                    stripes, held = defaultdict(dict), 0
        yield from written(stripes)

    return documents.mapInArrow(fold, _STRIPE)


def merged_stripes(stripes: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """One stripe for each term of a language that stands in ``least_documents`` documents or more."""
    def merge(batches):
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))

        def merged():
            for (lang, term), same in groupby(rows, lambda row: row[:2]):
                documents, total = 0, defaultdict(int)
                for _, _, n, sources, counts in same:
                    documents += n
                    for source, count in zip(sources, counts):
                        total[source] += count
                yield lang, term, documents, total

        yield from _in_batches(merged())

    # The window brings a term's stripes together in order, so rare terms never reach Python.
    held = F.sum("documents").over(Window.partitionBy("lang", "term"))
    common = stripes.withColumn("held", held).where(F.col("held") >= least_documents).drop("held")
    return common.mapInArrow(merge, _STRIPE)


def billionths(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(1e9 * counts / totals), exact for totals below 9e15."""
    share, rest = np.zeros(np.broadcast(counts, totals).shape, np.int64), counts
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // totals, rest * 1000 % totals
    return share + 1


class _Language:
    """Sources of a language in order, and what their and its own counts are divided by."""

    def __init__(self, sources: list[str], totals: list[int], terms: int, added: int):
        self.sources, self.place = sources, {source: i for i, source in enumerate(sources)}
        self.divisors = np.array(totals, np.int64) + added * terms
        self.divisor = np.int64(sum(totals) + added * terms)


def divergences(stripes: DataFrame, languages: dict[str, _Language], added: int, part: int) -> DataFrame:
    """lang, source, item, value and whether the item is a term, from merged stripes.

    Items are other sources, with sums over the task's terms, and the terms
    that a source uses more than its language does. Only the ``part``-th block of each
    language's sources is compared with the others, so that a task's sums fit in memory.
    """
    def rows(lang, sources, items, values, is_term):
        n = len(items)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * n, pa.string()), pa.array(sources, pa.string()), pa.array(items, pa.string()),
             pa.array(values, pa.int64()), pa.array([is_term] * n, pa.bool_())],
            ["lang", "source", "item", "value", "is_term"])

    def compare(batches):
        sums = {}
        for batch in batches:
            stripes = sorted(zip(*(batch[name].to_pylist() for name in ("lang", "term", "sources", "counts"))))
            for name, same in groupby(stripes, lambda stripe: stripe[0]):
                language, same = languages[name], list(same)
                n = len(language.sources)
                width = max(1, CELLS_HELD // n)
                own = slice(part * width, min((part + 1) * width, n))
                if own.start >= n:
                    continue
                total = sums.setdefault(name, np.zeros((own.stop - own.start, n), np.int64))
                for first in range(0, len(same), width):
                    terms = same[first:first + width]
                    counts = np.zeros((len(terms), n), np.int64)
                    for row, (_, _, sources, found) in enumerate(terms):
                        counts[row, [language.place[source] for source in sources]] = found
                    shares = billionths(counts + added, language.divisors)
                    for row, source in enumerate(range(n)[own]):
                        total[row] += np.abs(shares - shares[:, source, None]).sum(0)
                    more = shares - billionths(counts.sum(1) + added, language.divisor)[:, None]
                    row, source = np.nonzero((counts > 0) & (more > 0))
                    mine = (source >= own.start) & (source < own.stop)
                    row, source = row[mine], source[mine]
                    yield rows(name, [language.sources[i] for i in source], [terms[i][1] for i in row],
                               more[row, source], True)
        for name, total in sums.items():
            sources, first = languages[name].sources, part * max(1, CELLS_HELD // total.shape[1])
            for row, values in enumerate(total):
                yield rows(name, [sources[first + row]] * len(sources), sources, values, False)

    return stripes.mapInArrow(compare, "lang string, source string, item string, value long, is_term boolean")


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, added: int = ADDED_COUNT,
                      top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source's use of words is from other sources' and from its language's.

    Needs text, lang and source; null counts as empty text, also as a name.
    Terms that fewer than ``least_documents`` documents of a language hold are
    left out. Returns lang, source, part, item, value and rank, largest value
    first and ties by item. In part ``pair``, items are the language's other
    sources, and values the sum of differences in probability over all terms,
    in billionths. In part ``term``, they are the ``top_terms`` terms that the
    source uses most above its language. Without kept terms, pairs have value 0.

    The sources' names and totals are held by the driver and every task; they
    are fewer than the square root of the result's rows.
    """
    small_batches(documents.sparkSession)
    documents = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
                                   for name in ("lang", "source", "text")))
    kept = materialize(merged_stripes(term_stripes(documents), least_documents))
    used = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("use")).groupBy(
        "lang", F.col("use.sources").alias("source")).agg(F.sum("use.counts").alias("n"))
    groups = materialize(documents.select("lang", "source").distinct().join(used, ["lang", "source"], "left"))
    terms = dict(kept.groupBy("lang").count().collect())
    totals = defaultdict(dict)
    for lang, source, n in groups.collect():
        totals[lang][source] = n or 0
    languages = {lang: _Language(sorted(found), [found[s] for s in sorted(found)], terms[lang], added)
                 for lang, found in totals.items() if lang in terms}
    most = max((len(language.sources) for language in languages.values()), default=1)
    parts = range(-(-most // max(1, CELLS_HELD // most)))
    found = materialize(reduce(DataFrame.unionAll, (divergences(kept, languages, added, part) for part in parts)))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = found.where("is_term").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    sums = found.where("not is_term").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where(
        "source != item")
    pairs = others.join(sums, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    pairs = pairs.withColumn("rank", F.row_number().over(best))
    columns = ["item", "value", "rank"]
    return pairs.select("lang", "source", F.lit("pair").alias("part"), *columns).unionByName(
        top.select("lang", "source", F.lit("term").alias("part"), *columns))


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the folder's document sources within each language."""
    return source_divergence(read_table(spark, folder, "documents"))
