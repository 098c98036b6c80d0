"""Score documents for toxicity after undoing disguised spelling.

Insults are often written so that a word list misses them: digits and signs for
letters ("1d10t"), letters spaced out ("s c u m") or repeated ("stuuupid"). Such
stretches are read as the noisy output of a channel. The possible readings of
each character form a lattice, and a Viterbi search picks the likeliest path
under a character model (4-grams) counted over all documents. Stretches without
any such sign have one reading only and stay as they are.

The restored text is then scored by marker words, or word beginnings, that
labelled toxic documents have and clean ones lack. What counts is in how many
different places a marker stands, told by the word after it, so the ordinary
words of a toxic text that was copied often don't become markers.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import spans
from tributary.llm.tables import bounded_sample, read_table, texts
from tributary.session import materialize

LABELLED_ROWS = 20_000
# A marker must stand in as many places as this share of the toxic training documents, and be this sure.
MARKER_SHARE, MARKER_PRECISION = 0.005, 0.7
# Places added to each marker's count at the average share of toxic documents, so that few places prove little.
DOUBT = 5

# Letters that a digit or sign may stand for.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou"}
# Log probability of each liberty that a reading takes.
SUBSTITUTED, SHORTENED, JOINED, LITERAL = -1.0, -0.5, -0.5, -3.0

# Single letters in a row; letters joined to digits or signs; a letter three times or more.
# A search starts only where a run of characters does, so that long unbroken ones take linear time.
_SIGNS = "".join(map(re.escape, DISGUISES))
_PLAIN = rf"[^\W_{_SIGNS}]"
_DISGUISED = re.compile(
    rf"(?<![^\W_])[^\W\d_](?:[ ._*-][^\W_]){{3,}}(?![^\W_])"
    rf"|(?:(?<!{_PLAIN}){_PLAIN}++|(?<!{_PLAIN})(?<![{_SIGNS}])|(?<=\w)(?!\w))[{_SIGNS}]++(?=[^\W\d_])[\w{_SIGNS}]*"
    rf"|(?<!\w)\w*([^\W\d_])\1\1\w*")
_WORD = re.compile(r"[^\W\d_]+")

# Five-bit symbols of the character model: 1-26 for a-z, 27-31 for bytes of other letters, 0 for the rest.
_SYMBOLS = np.zeros(256, np.uint32)
_SYMBOLS[97:123] = np.arange(1, 27)
_SYMBOLS[65:91] = np.arange(1, 27)
_SYMBOLS[128:] = 27 + np.arange(128) % 5
_CONTEXTS = 1 << 15


def character_counts(documents: DataFrame) -> np.ndarray:
    """Occurrences of each run of four symbols over all documents."""
    def count(batches):
        total = np.zeros(_CONTEXTS << 5, np.int64)
        for batch in batches:
            for _, _, data, _ in spans.blocks(batch["text"]):
                s = np.concatenate([np.zeros(3, np.uint32), _SYMBOLS[data], np.zeros(1, np.uint32)])
                runs = s[:-3] << 15 | s[1:-2] << 10 | s[2:-1] << 5 | s[3:]
                total += np.bincount(runs, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["run", "n"])

    counts = np.zeros(_CONTEXTS << 5)
    rows = texts(documents).select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    for run, n in rows.collect():  # at most 2 ** 20 rows, as long as texts use few alphabets far fewer
        counts[run] = n
    return counts


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Log probability of a symbol after three others, backing off to shorter contexts."""
    table = counts.reshape(32, 32, 32, 32)
    smooth = (table.sum((0, 1, 2)) + 1) / (table.sum() + 32)
    for context in ((0, 1), (0,), ()):
        n = table.sum(context) if context else table
        smooth = (n + 4 * smooth) / (n.sum(-1, keepdims=True) + 4)
    return np.log(smooth).astype(np.float32).reshape(-1)


class Restorer:
    """Likeliest plain reading of disguised stretches of text."""

    def __init__(self, model: np.ndarray):
        self.model = model
        self.known: dict[str, str] = {}

    def _readings(self, text: str) -> list[list[tuple[str, float]]]:
        """For each place, the letters it may stand for and what that costs."""
        spaced = len(text) > 2 and all(c in " ._*-" for c in text[1::2])
        places, run = [], 0
        for i, c in enumerate(text):
            run = run + 1 if i and c == text[i - 1] else 1
            options = [(letter, SUBSTITUTED) for letter in DISGUISES.get(c, "")]
            options.append((c, LITERAL if options else 0.0))
            if spaced and i % 2:
                options = [("", JOINED), (c, LITERAL)]
            elif run > 1 and c.isalpha():
                options.append(("", SHORTENED))
            places.append(options)
        return places

    def read(self, text: str) -> str:
        """The stretch as its likeliest path through the lattice spells it."""
        known = self.known.get(text)
        if known is not None:
            return known
        model = self.model
        paths: dict[int, tuple[float, str]] = {0: (0.0, "")}
        for options in self._readings(text):
            ahead: dict[int, tuple[float, str]] = {}
            for letter, cost in options:
                symbols = _SYMBOLS[list(letter.encode("utf-8", "replace"))].tolist()
                for state, (score, read) in paths.items():
                    score += cost
                    for s in symbols:
                        score += model[state << 5 | s]
                        state = (state << 5 | s) & (_CONTEXTS - 1)
                    if state not in ahead or score > ahead[state][0]:
                        ahead[state] = (score, read + letter)
            paths = ahead
        best = max((score + model[state << 5], read) for state, (score, read) in paths.items())[1]
        if len(self.known) > 200_000:
            self.known.clear()
        self.known[text] = best
        return best

    def restore(self, text: str) -> str:
        """The lower-cased text with every disguised stretch in its likeliest reading."""
        return _DISGUISED.sub(lambda m: self.read(m[0]), text.lower())


def features(text: str) -> dict[str, str]:
    """Words of a restored text and, marked with a dash, their first four to six letters.

    Each comes with the place where it last stands: the rest of the word and the next word.
    """
    words = _WORD.findall(text)
    found = {}
    for word, following in zip(words, [*words[1:], ""], strict=True):
        found[word] = following
        for n in (4, 5, 6):
            if len(word) >= n:
                found[word[:n] + "-"] = f"{word[n:]} {following}"
    return found


def precision(toxic, clean, base: float):
    """How surely a feature that stands in so many toxic and clean places tells toxic text."""
    return (toxic + DOUBT * base) / (toxic + clean + DOUBT)


def choose_markers(places: dict[str, tuple[int, int]], least: int, base: float) -> dict[str, float]:
    """Features that hold by themselves, with their precision.

    Longest first, a word beginning must still be sure enough without the
    places that chosen longer ones explain: "lose-" isn't, given "loser".
    """
    chosen: dict[str, float] = {}
    outermost: dict[str, tuple[int, int]] = {}
    for feature in sorted(places, key=lambda f: (-len(f.rstrip("-")), f[-1] == "-", f)):
        toxic, clean = places[feature]
        if feature[-1] == "-":
            inside = [f for f in outermost if f.startswith(feature[:-1])]
            toxic -= sum(outermost[f][0] for f in inside)
            clean -= sum(outermost[f][1] for f in inside)
            if toxic < least or precision(toxic, clean, base) < MARKER_PRECISION:
                continue
            for f in inside:
                del outermost[f]
        chosen[feature] = precision(toxic, clean, base)
        outermost[feature] = places[feature]
    return chosen


def fit(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> tuple[np.ndarray, dict[str, float], float]:
    """Character model, markers with their precision, and the rate of toxic documents without one.

    ``labels`` has doc_id and toxic (0 or 1). Markers come from at most
    ``labelled_rows`` labelled documents, the character model from all.
    """
    spark = documents.sparkSession
    model = log_probabilities(character_counts(documents))
    shared = spark.sparkContext.broadcast(model)
    chosen = bounded_sample(labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
                            .agg(F.max("toxic").alias("toxic")), "doc_id", labelled_rows)

    def restore(batches):
        restorer = Restorer(shared.value)
        for batch in batches:
            restored = pa.array([restorer.restore(text.as_py()) for text in batch["text"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["text"], restored, batch["toxic"]], ["text", "restored", "toxic"])

    sample = materialize(texts(documents).where("text is not null").join(F.broadcast(chosen), "doc_id")
                         .groupBy("text").agg(F.max("toxic").cast("int").alias("toxic"))
                         .mapInArrow(restore, "text string, restored string, toxic int"))
    restored = sample.select("restored", "toxic")
    sizes = dict(sample.groupBy("toxic").count().collect())
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic:
        return model, {}, 0.0
    least = max(3, math.ceil(MARKER_SHARE * n_toxic))

    def count(batches):
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, is_toxic in zip(*batch.to_pydict().values(), strict=True):
                (toxic if is_toxic else clean).update(features(text).keys())
        names = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([toxic[f] for f in names], pa.int64()),
             pa.array([clean[f] for f in names], pa.int64())], ["feature", "toxic", "clean"])

    base = n_toxic / (n_toxic + n_clean)

    def precise(counts: DataFrame) -> DataFrame:
        return counts.where((F.col("toxic") >= least)
                            & (precision(F.col("toxic"), F.col("clean"), base) >= MARKER_PRECISION))

    by_document = precise(restored.mapInArrow(count, "feature string, toxic long, clean long")
                          .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    # All of them; the labelled texts are bounded, and few of their words stand only in toxic ones.
    candidates = spark.sparkContext.broadcast({r["feature"] for r in by_document.select("feature").collect()})

    def places(batches):
        for batch in batches:
            rows = [(f, place, is_toxic) for text, is_toxic in zip(*batch.to_pydict().values(), strict=True)
                    for f, place in features(text).items() if f in candidates.value]
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                                              pa.array(columns[2], pa.int32())], ["feature", "place", "toxic"])

    by_place = precise(restored.mapInArrow(places, "feature string, place string, toxic int").distinct()
                       .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    markers = choose_markers({r["feature"]: (r["toxic"], r["clean"]) for r in by_place.collect()}, least, base)
    scored = toxicity_scores(sample.select(F.lit(0).alias("doc_id"), "text").where("toxic = 1"), model, markers, 0.0)
    missed = scored.where("score = 0").count()
    return model, markers, missed / max(1, missed + n_clean)


def toxicity_scores(documents: DataFrame, model: np.ndarray, markers: dict[str, float], rest: float) -> DataFrame:
    """doc_id, score (0 to 1) and markers found for every document.

    Each marker found makes the document toxic with the marker's precision,
    whatever the others say; ``rest`` is the chance without any. Null or empty
    texts score ``rest``. Very long texts are read whole.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model, markers))

    def score(batches):
        model, markers = shared.value
        whole = {m for m in markers if m[-1] != "-"}
        starts = {m[:-1] for m in markers if m[-1] == "-"}
        sizes = sorted({len(s) for s in starts})
        restorer = Restorer(model)
        for batch in batches:
            scores, found = [], []
            for text in batch["text"]:
                words = set(_WORD.findall(restorer.restore(text.as_py() or "")))
                hits = words & whole
                for n in sizes:
                    hits |= {s + "-" for s in starts & {w[:n] for w in words}}
                scores.append(1 - (1 - rest) * math.prod(1 - markers[m] for m in hits))
                found.append(sorted(hits))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64()),
                                              pa.array(found, pa.list_(pa.string()))], ["doc_id", "score", "markers"])

    return texts(documents).mapInArrow(score, "doc_id long, score double, markers array<string>")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four in five.

    Rows whose crc32 of doc_id as text leaves remainder 0 when divided by 5
    are held out: their labels are never read.
    """
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    scored = toxicity_scores(documents, *fit(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "markers")
