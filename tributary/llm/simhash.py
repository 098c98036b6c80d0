"""Group documents whose SimHash fingerprints differ in a few bits, by an index of positional bytes.

A fingerprint has 64 bits: each is the majority vote of that bit in the hashes
of the document's word shingles. Seen as 8 bytes in fixed positions, two
fingerprints that differ in at most two bits share at least six positional
bytes. A count filter keeps the pairs that reach this minimum. Lists for one
byte each would hold 1/256 of all fingerprints, and tallying them pair by pair
would take quadratic time. So the minimum is built into the lists: one list for
each choice of six positions and their bytes. Documents that meet on a list
share six bytes, and every pair that does meets on one.

Only the other two bytes are left to verify on a list, so it has 65,536
different fingerprints at most. They aren't compared pair by pair either: two
values differ in at most two bits exactly if some value is at most one bit from
both. Each fingerprint is noted under the 17 values that are one bit from it or
equal, and those that meet there are linked to the lowest document.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.tables import pieces, read_table, texts
from tributary.session import materialize

SHINGLE_WORDS, SEED = 5, 42
_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")

# The two byte positions that each kind of list leaves out.
_LEFT_OUT = list(combinations(range(8), 2))
# Zero or one changed bit in two bytes.
_ONE_BIT = np.array([0, *(1 << bit for bit in range(16))], np.int64)
# Members of lists that are linked at a time; a longer list is taken alone.
_MEMBERS_AT_A_TIME = 100_000


def bit_votes(text: bytes, shingle_words: int) -> tuple[int, np.ndarray]:
    """Number of shingles of a text, and in how many of their hashes each of the 64 bits is set."""
    n, votes, before = 0, np.zeros(64, np.int64), []

    def count(shingles):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], ">u8")
        return len(hashes), np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)

    for piece in pieces(text, _WHITE_SPACE):
        words = before + piece.split()  # of bytes, this splits at ASCII white space only
        if len(words) >= shingle_words:
            more, more_votes = count(zip(*(words[i:] for i in range(shingle_words))))
            n, votes = n + more, votes + more_votes
        before = words[max(len(words) - shingle_words + 1, 0):]
    return (n, votes) if n or not before else count([before])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the SimHash of its text as a signed long; zero for texts without words.

    Repeated shingles vote each time. A text shorter than a shingle is one.
    """
    def vote(batches):
        for batch in batches:
            found = np.zeros((batch.num_rows, 64), bool)
            for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
                n, votes = bit_votes((text or b"").lower(), shingle_words)
                found[row] = 2 * votes > n
            prints = np.packbits(found, axis=1).view(">i8").ravel().astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints)], ["doc_id", "fingerprint"])

    return texts(documents).mapInArrow(vote, "doc_id long, fingerprint long")


def shared_byte_lists(prints: DataFrame) -> DataFrame:
    """One row for each six positional bytes that several fingerprints share: members (rest, doc_id).

    ``rest`` is the value of the two other bytes. ``prints`` must hold each fingerprint once.
    """
    def byte(position: int):
        return F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(0xFF)

    def all_but(low: int, high: int):
        left_out = np.uint64(0xFF << 8 * low | 0xFF << 8 * high)
        return F.col("fingerprint").bitwiseAND(int((~left_out).astype(np.int64)))

    posts = F.array(*[
        F.struct(F.lit(kind).alias("kind"), all_but(low, high).alias("shared"),
                 (byte(high) * 256 + byte(low)).cast("int").alias("rest"))
        for kind, (low, high) in enumerate(_LEFT_OUT)])
    posted = prints.select("doc_id", F.explode(posts).alias("post")).select("doc_id", "post.*")
    lists = posted.groupBy("kind", "shared").agg(F.collect_list(F.struct("rest", "doc_id")).alias("members"))
    return lists.where(F.size("members") > 1).select("members")


def _links(lists: np.ndarray, rest: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Pairs of document and lowest document that share a value one bit away at most, on the same list."""
    near = (lists[:, None] << 16 | rest[:, None] ^ _ONE_BIT).ravel()
    doc_id = np.repeat(doc_id, len(_ONE_BIT))
    order = np.lexsort((doc_id, near))
    near, doc_id = near[order], doc_id[order]
    first = np.flatnonzero(np.concatenate([[True], near[1:] != near[:-1]]))
    lowest = np.repeat(doc_id[first], np.diff(np.append(first, len(near))))
    apart = doc_id != lowest
    return np.unique(np.stack([doc_id[apart], lowest[apart]]), axis=1)


def close_fingerprints(lists: DataFrame) -> DataFrame:
    """Links (a, b) between the documents on each list, connecting those whose fingerprints are two bits apart."""
    def link(batches):
        for batch in batches:
            members = batch["members"]
            ends = members.offsets.to_numpy() - members.offsets[0].as_py()
            rest, doc_id = (column.to_numpy() for column in members.flatten().flatten())
            row = 0
            while row < len(members):
                end = max(row + 1, int(np.searchsorted(ends, ends[row] + _MEMBERS_AT_A_TIME, "right")) - 1)
                part = slice(ends[row], ends[end])
                lists = np.repeat(np.arange(end - row), np.diff(ends[row:end + 1]))
                a, b = _links(lists, rest[part].astype(np.int64), doc_id[part])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
                row = end

    return lists.mapInArrow(link, "a long, b long")


def fingerprint_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The group of documents with close fingerprints that each document belongs to.

    Returns doc_id, fingerprint (a signed long) and component_id, the lowest
    doc_id that it reaches over links of at most two bits, itself included.
    Null, empty and blank texts have fingerprint zero and are linked like
    others. Rows that repeat a doc_id are grouped by their own texts. A row
    without doc_id links no others, and gets the group of its fingerprint if a
    row with doc_id has the same, else null.
    """
    prints = materialize(fingerprints(documents, shingle_words))
    # One document for each fingerprint; the others follow it.
    first = materialize(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    groups = connected_components(close_fingerprints(shared_byte_lists(first)))
    lowest = first.select("fingerprint", F.col("doc_id").alias("first_id")).join(
        groups.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(materialize(lowest), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def simhash_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the folder's documents by SimHash of 3-word shingles, fingerprints as hexadecimal digits."""
    groups = fingerprint_groups(read_table(spark, folder, "documents"), shingle_words=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
