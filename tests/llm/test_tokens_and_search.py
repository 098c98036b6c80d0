"""Token counts and packing against the tokenizer libraries, and top-k search against all products."""

import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from tributary.llm import packing, token_counts, top_k_search

ODD_TEXTS = ["", " ", "  a  b", "é\x00 \t\n  x", "a <|endoftext|> b <s> </s>", "\n\n a", "x \ny", "x\n  y   z", "a\x85 b",
             "日本語 テスト 🎉", "it's  we're 12 3a", "x" + " " * 40 + "y", "word.\nWord, word!"]


def texts(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()
    return ODD_TEXTS + [r.text for r in rows]


def test_every_prefix_has_the_librarys_count(spark, documents, data_dir):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = list(enumerate(texts(spark, data_dir)))
    counted = token_counts.prefix_token_counts(documents(rows), path).withColumn("fits", token_counts.characters_within(9))
    for r in counted.collect():
        text = rows[r.doc_id][1]
        assert (r.n_tokens, r.n_bytes) == (len(model.encode(text)), len(text.encode()))
        if len(text) < 400:
            assert r.prefix_tokens == [len(model.encode(text[:i])) for i in range(1, len(text) + 1)]
            assert r.fits == max([i for i, n in enumerate(r.prefix_tokens, 1) if n <= 9], default=0)


def test_odd_and_very_long_texts_are_counted_row_by_row(spark, odd, documents):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    long_text = "long " * (token_counts.HANDED_ON // 5 + 1)
    rows = odd.select("doc_id", "text").union(documents([(8, long_text), (9, "after it")])).coalesce(1)
    counted = token_counts.prefix_token_counts(rows, path).withColumn("prefixes", F.size("prefix_tokens")).drop("prefix_tokens")
    expected = [(r.doc_id, len((r.text or "").encode()), len(model.encode(r.text or "")), len(r.text or "")) for r in rows.collect()]
    assert [tuple(r) for r in counted.collect()] == expected
    assert token_counts.prefix_token_counts(odd.limit(0), path).count() == 0


def test_packed_pieces_are_the_documents_tokens(spark, documents, data_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = list(enumerate(texts(spark, data_dir)))
    pieces = packing.pack_documents(documents(rows), path, with_ids=True).orderBy("doc_id", "piece").collect()
    joined, filled = {i: [] for i, _ in rows}, {}
    for p in pieces:
        assert p.start == len(joined[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        assert p.length == 1024 or p.piece == 0
        joined[p.doc_id] += p.ids
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert joined == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in rows}
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(filled) <= 1.02 * sum(p.length for p in pieces) / 1024 + 1


def test_a_plan_without_perfect_pairs_is_still_full():
    lines = packing.plan_packing({600: 3, 300: 4, 100: 5}, capacity=1000)
    assert {sequence for _, _, sequence, _ in lines} <= {0, 1, 2, 3}


def test_pieces_that_belong_together_are_fixed_even_if_they_leave_room():
    lines = packing.plan_packing({17: 1, 16: 1, 9: 1, 7: 1, 5: 2}, capacity=30)
    assert {sequence for _, _, sequence, _ in lines} == {0, 1}


def test_search_gives_the_best_of_all(spark):
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(0, 0.2, (1500, 16)), 1)  # rounded, so that scores tie
    vectors[200:500] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # Made-up broken vectors, which take no part.
    rows += [(5000, None), (5001, [1.0, None]), (5002, [float("nan")] * 16), (5003, [float("inf")] * 16), (None, [1.0] * 16), rows[3]]
    quantised = top_k_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = top_k_search.top_k(quantised.where(F.col("vec_id") % 20 == 0), quantised, k=9).orderBy("query_id", "rank").collect()
    whole = np.floor(vectors * 64).astype(int)
    expected = []
    for q in range(0, 1500, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores)).tolist() if i != q][:9]
        expected += [(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)]
    assert [tuple(r) for r in got] == expected
    assert top_k_search.top_k(quantised.limit(0), quantised).count() == 0


def test_search_is_exact_with_many_dimensions():
    vectors = np.random.default_rng(6).integers(-60, 60, (1500, 400))
    assert_best(vectors, np.arange(0, 1500, 50), 9)


def assert_best(vectors, own, k):
    query, found, got = top_k_search.ImpactIndex(np.arange(len(vectors)), vectors).search(vectors[own], k, own)
    for place, q in enumerate(own.tolist()):
        scores = vectors.astype(object) @ vectors[q].astype(object)
        best = [i for i in sorted(range(len(vectors)), key=lambda i: (-scores[i], i)) if i != q][:k]
        assert found[query == place].tolist() == best
        assert got[query == place].tolist() == [scores[i] for i in best]


def test_search_is_exact_over_many_parts_copies_and_sizes():
    rng = np.random.default_rng(7)
    for scale in (3, 1000, 3_000_000):
        vectors = (rng.normal(0, 1, (9000, 24)) * rng.choice([0.1, 1, 5], (9000, 1)) * scale).astype(np.int64)
        vectors[rng.integers(0, 9000, 3000)] = vectors[5]
        vectors[7] = 0
        assert_best(vectors, np.array([5, 7, 4000, 8999]), 20)


def test_large_components_take_part(spark):
    rows = [(1, [1e8, 1.0]), (2, [2.0, 0.0]), (3, [0.0, 3.0])]
    table = top_k_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = top_k_search.top_k(table.where("vec_id = 2"), table).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 128 * 64 * 10 ** 8), (3, 0)]
