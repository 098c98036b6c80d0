"""Find near-duplicate documents by their shared word sequences, exactly.

Two documents are linked if the Jaccard similarity of their sets of word
shingles is at least ``percent`` in a hundred. Candidates come from MinHash
signatures: a document is posted under each pair of signature coordinate and
value. Two documents as similar as asked collide in at least
:func:`least_matches` of the pairs, but for one pair of documents in a million
at the very threshold. So if each document's pairs are sorted by how many
documents have them, rare ones first, two such documents also meet in the first
``coordinates - least_matches + 1`` pairs of both, and the long lists of common
passages are skipped.

Documents that meet, directly or through others, are a family. Within it the
collisions of all pairs are counted, and only pairs with enough of them hold a
family together, so unlike documents that share a passage part again. What is
left is confirmed on full shingle sets. Both steps compare a family in square
cells of blocks, so that no task gets more than two blocks of one family and no
pair of documents ever becomes a row. Documents with equal sets are one from
the start.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import spans
from tributary.llm.components import connected_components
from tributary.llm.tables import free_name, read_table, texts
from tributary.session import materialize

SHINGLE_WORDS, SIMILARITY_PERCENT = 5, 80
COORDINATES = 32
# Share of the pairs at the very threshold that may have too few collisions.
MISSED = 1e-6
# Documents of a block, for small families; it grows with the root of the family's size.
BLOCK_DOCUMENTS = 64

_FACTORS = spans.mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle, sorted by both; A-Z count as a-z.

    A document with fewer words than ``size`` is one shingle, without words none.
    """
    data = spans.lower_ascii(data)
    starts, ends, first = spans.split(data, bounds, spans.WHITE_SPACE)
    words = np.diff(first)
    counts = np.maximum(words - size + 1, np.minimum(words, 1))
    row = np.repeat(np.arange(len(words)), counts)
    at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + first[row]
    hashes = spans.hash_runs(spans.hash_runs(data, starts, ends), at, np.minimum(at + size, first[1:][row]))
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


def signatures(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, set_1 and set_2 (128 bits that tell sets apart), and the MinHash signature."""
    def sign(batches):
        for batch in batches:
            for first, end, data, bounds in spans.blocks(batch["text"]):
                row, hashes = shingle_sets(data, bounds, shingle_words)
                counts = np.bincount(row, minlength=end - first)
                full = np.flatnonzero(counts)
                opens = (np.cumsum(counts) - counts)[full]
                lowest = np.zeros((end - first, COORDINATES), np.int32)
                sums = np.zeros((2, end - first), np.uint64)
                if len(full):
                    for i, factor in enumerate(_FACTORS):
                        values = (hashes * factor >> np.uint64(32)).astype(np.uint32)
                        lowest[full, i] = np.minimum.reduceat(values, opens).view(np.int32)
                    for i in (0, 1):
                        sums[i, full] = np.add.reduceat(spans.mix(hashes + np.uint64(i)), opens)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, end - first), pa.array(counts, pa.int64()),
                     pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                     pa.ListArray.from_arrays(np.arange(0, lowest.size + 1, COORDINATES, dtype=np.int32), lowest.ravel())],
                    ["doc_id", "n_shingles", "set_1", "set_2", "signature"])

    return texts(documents).mapInArrow(
        sign, "doc_id long, n_shingles long, set_1 long, set_2 long, signature array<int>")


def least_matches(percent: int) -> int:
    """Coordinates in which all but ``MISSED`` of the pairs with that similarity agree, at least one.

    Each coordinate agrees with a probability equal to the similarity. Below 36
    percent, more pairs than that agree in none.
    """
    share, matches, below = percent / 100, 0, 0.0
    while matches < COORDINATES:
        below += comb(COORDINATES, matches) * share ** matches * (1 - share) ** (COORDINATES - matches)
        if below > MISSED:
            break
        matches += 1
    return max(matches, 1)


def meeting_documents(signed: DataFrame, matches: int) -> DataFrame:
    """Links (a, b) that connect all documents which agree in ``matches`` coordinates, and some others.

    They share a pair of coordinate and value among their rarest.

    In each list of documents, all are linked to the lowest.
    """
    pairs = F.posexplode("signature").alias("coordinate", "value")
    posts = signed.select("doc_id", pairs).select(
        "doc_id", (F.col("coordinate").cast("long") * (1 << 32) + F.col("value")).alias("pair"))
    shared = materialize(posts.groupBy("pair").count().where("count > 1"))
    # Pairs that no other document has come first in a document's order, but need no list.
    room = F.lit(COORDINATES - matches + 1) - (COORDINATES - F.size("pairs"))
    rarest = (posts.join(shared, "pair").groupBy("doc_id")
              .agg(F.array_sort(F.collect_list(F.struct("count", "pair"))).alias("pairs"))
              .where(room > 0).select("doc_id", F.explode(F.slice("pairs", F.lit(1), room)).alias("post"))
              .select("doc_id", F.col("post.pair").alias("pair")))
    rarest = materialize(rarest)
    lowest = materialize(rarest.groupBy("pair").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1"))
    return rarest.join(lowest, "pair").where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct()


def lowest_linked(linked: np.ndarray) -> np.ndarray:
    """The first place that each one is connected to in the square table ``linked``."""
    lowest = np.arange(len(linked))
    while True:
        lower = np.minimum(lowest, np.where(linked, lowest, len(linked)).min(1))
        lower = lower[lower]
        if (lower == lowest).all():
            return lowest
        lowest = lower


def cell_links(ids: np.ndarray, block: np.ndarray, linked: np.ndarray) -> pa.Table:
    """Links (a, b) that connect a cell's documents as the square table ``linked`` does.

    A cell of two blocks leaves out what either block's own cell finds: it
    gives one link for each part of a block that the other block connects to
    something. So a family's links grow with its documents, not its cells.
    """
    lowest = lowest_linked(linked)
    gives = ids[lowest] != ids
    if (block != block[0]).any():
        gives &= lowest_linked(linked & (block[:, None] == block)) == np.arange(len(ids))
    return pa.table({"a": ids[gives], "b": ids[lowest[gives]]})


def in_cells(documents: DataFrame, families: DataFrame) -> DataFrame:
    """The documents of each family (doc_id, component_id), once for each cell (family, row, column) they belong to.

    Any two documents of a family share a cell. ``block`` is the document's own, one of the cell's row and column.
    """
    sizes = families.groupBy(F.col("component_id").alias("family")).agg((F.count("*") + 1).alias("size"))
    members = families.select("doc_id", F.col("component_id").alias("family")).union(
        sizes.select("family", "family"))
    blocks = F.ceil(F.col("size") / F.greatest(F.lit(BLOCK_DOCUMENTS), 3 * F.sqrt("size"))).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    cells = (members.join(materialize(sizes), "family").withColumn("blocks", blocks).withColumn("block", block)
             .select(F.col("doc_id").alias("member"), "family", "block",
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    cells = cells.select("member", "family", "block", F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column"))
    cells = cells.groupBy("member").agg(F.collect_list(F.struct("family", "row", "column", "block")).alias("cells"))
    # The members grow with the corpus, so they are never broadcast, however few they are in a small one.
    return documents.join(materialize(cells).hint("merge"), F.col("doc_id") == F.col("member")).select(
        *documents.columns, F.explode("cells").alias("cell")).select(*documents.columns, "cell.*")


def colliding_links(signed: DataFrame, families: DataFrame, matches: int) -> DataFrame:
    """Links (a, b) that connect the documents of each family whose signatures agree in ``matches`` coordinates."""
    def count(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        signature = table["signature"].combine_chunks().flatten().to_numpy().reshape(len(ids), COORDINATES)
        collisions = np.zeros((len(ids), len(ids)), np.uint8)
        for values in signature.T:
            collisions += values[:, None] == values
        return cell_links(ids, table["block"].to_numpy(), collisions >= matches)

    return in_cells(signed.select("doc_id", "signature"), families).groupBy("family", "row", "column").applyInArrow(
        count, "a long, b long")


def similar_in_cell(ids: np.ndarray, block: np.ndarray, column: pa.Array, shingle_words: int, percent: int) -> pa.Table:
    """Links that connect the documents of a cell as far as similar pairs do."""
    rows, hashes = [], []
    for first, _, data, bounds in spans.blocks(column):
        row, found = shingle_sets(data, bounds, shingle_words)
        rows.append(row + first)
        hashes.append(found)
    row, found = np.concatenate(rows), np.concatenate(hashes)
    n = len(ids)
    sizes = np.bincount(row, minlength=n)
    _, which, counts = np.unique(found, return_inverse=True, return_counts=True)
    common = counts > 1
    number = np.cumsum(common) - 1
    use = common[which]
    row, column_of = row[use], number[which[use]]
    order = np.argsort(column_of, kind="stable")
    row, column_of = row[order], column_of[order]
    both = np.zeros((n, n), np.float32)
    width = 4096
    for low in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column_of, (low, low + width))
        has = np.zeros((n, width), np.float32)
        has[row[a:b], column_of[a:b] - low] = 1
        both += has @ has.T
    both = both.astype(np.int64)
    linked = (100 * both >= percent * (sizes[:, None] + sizes - both)) & (sizes > 0)
    return cell_links(ids, block, linked)


def near_duplicate_links(documents: DataFrame, families: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect similar documents of each family (doc_id, component_id)."""
    def compare(table: pa.Table) -> pa.Table:
        return similar_in_cell(table["doc_id"].to_numpy(), table["block"].to_numpy(), table["text"].combine_chunks(),
                               shingle_words, percent)

    return in_cells(texts(documents), families).groupBy("family", "row", "column").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Returns doc_id, n_shingles (distinct ones), component_id (the lowest
    doc_id it is linked to, directly or through others; itself if none) and
    kept (whether that is its own). Null and wordless texts have no shingles
    and no links. Rows that repeat a doc_id get one group; a row without
    doc_id is kept, in no group.
    """
    signed = materialize(signatures(documents, shingle_words))
    worded = signed.where("doc_id is not null and n_shingles > 0")
    # One document for each distinct set; the others follow it.
    first = materialize(worded.groupBy("set_1", "set_2").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("signature").alias("signature")))
    matches = least_matches(percent)
    families = connected_components(meeting_documents(first, matches))
    families = connected_components(colliding_links(first, families, matches))
    groups = connected_components(near_duplicate_links(documents, families, shingle_words, percent))
    lowest = first.select("set_1", "set_2", F.col("doc_id").alias("first_id")).join(
        groups.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        "set_1", "set_2", F.coalesce("component_id", "first_id").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "set_1", "set_2").join(materialize(lowest), ["set_1", "set_2"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents without near duplicates of an earlier one, unchanged."""
    gone = free_name(documents, "duplicate_id")
    duplicates = near_duplicates(documents, shingle_words, percent).where("not kept").select(F.col("doc_id").alias(gone))
    return documents.join(duplicates.distinct(), F.col("doc_id") == F.col(gone), "left_anti")


def near_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of the folder that share four fifths of their 4-word sequences."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)
