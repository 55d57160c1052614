"""Vector search, lexical ranking and token alignment against brute force. All texts are made up for
the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsimpact.llm import alignment, jobs, lexical_search, vector_search

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture
def folder(tmp_path):
    """Writes tables and gives their folder."""
    def write(**tables):
        for name, df in tables.items():
            df.coalesce(3).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def products(vectors, k=5):
    """Expected rows of the search among ``{id: vector}``, every fiftieth id a query."""
    whole = {}
    for key, vector in vectors.items():
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole[key] = [math.floor(256 * float(np.float32(x))) for x in vector]
    return [(q, rank, key, -score) for q in sorted(whole) if q % 50 == 0
            for rank, (score, key) in enumerate(sorted(
                (-sum(a * b for a, b in zip(whole[q], v)), key) for key, v in whole.items() if key != q)[:k], 1)]


@pytest.mark.parametrize("scale", [0.2, 3000.0, 1e6])
def test_highest_products(spark, folder, scale):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(6, 12))
    vectors = {k: (scale * (centres[k % 6] + 0.1 * draw.normal(size=12))).tolist() for k in range(700)}
    same = vectors[7]
    vectors |= {k: same for k in range(100, 350)}  # a third of all rows
    vectors |= {50: None, 51: None, 52: [None] + same[1:], 53: same[:-1] + [float("nan")], 54: same[:-1] + [float("inf")], 400: same[:5]}
    df = spark.createDataFrame([(k, v, "x", 1) for k, v in vectors.items()], "vec_id long, embedding array<float>, vector string, row int")
    got = jobs.nearest_vectors(spark, folder(embeddings=df))
    assert got.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect())) == products(vectors)


def test_few_vectors(spark, folder, tmp_path):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, 0.5]), (50, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    assert len(jobs.nearest_vectors(spark, folder(embeddings=df)).collect()) == 4
    df.limit(0).write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert jobs.nearest_vectors(spark, str(tmp_path / "none")).collect() == []


def test_most_vectors_are_ruled_out():
    """On grouped vectors the bounds stop the search early."""
    import pyarrow as pa

    draw = np.random.default_rng(2)
    vectors = np.round(1000 * np.repeat(np.eye(8), 2000, axis=0) + draw.normal(size=(16000, 8)))
    table = pa.table({"row": np.arange(16000), "id": np.arange(16000), "vector": pa.array(vectors.astype(int).tolist())})
    pivots = vector_search.far_apart(vectors[::16], 16)
    block = vector_search.Block(table, 8, np.float64, pivots)
    taken = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            taken.append(len(at))
            return np.asarray(self)[at]

    block.vectors = block.vectors.view(Counted)
    block.search(np.array([5]), vectors[5:6], vector_search.distances(vectors[5:6], pivots), 5)
    assert sum(taken) < 5000


def ranking(docs, items, k=10):
    """Expected ranks by the formulas, in Python's whole numbers."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    held = {key: Counter(term.findall((text or "").translate(lower))) for key, text in docs}
    held = {key: words for key, words in held.items() if words}
    n, total, df = len(held), sum(sum(w.values()) for w in held.values()), Counter(t for w in held.values() for t in w)
    rows = []
    for item, text in items:
        asked, scores = Counter(term.findall((text or "").translate(lower))), []
        for key, words in held.items():
            m = 25 + 75 * sum(words.values()) * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * words[t] // (1000 * words[t] + 8 * m))
                        for t, times in asked.items() if t in words)
            if score > 0:
                scores.append((-score, key))
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def corpus():
    draw = random.Random(3)
    words = [f"Word{draw.randrange(400)}" for _ in range(300)] + ["the", "É", "É.é", "a-b", "x y", "7", "\U0001f600"]
    docs = [(k, " ".join(draw.choices(words, k=draw.choice([1, 20, 300])))) for k in range(300)]
    docs += [(k, docs[0][1]) for k in range(300, 450)] + [(450, None), (451, ""), (452, " .\n"), (453, "the " * 30_000)]
    items = [(k, " ".join(draw.choices(words, k=30))) for k in range(140)]
    return docs, items + [(140, None), (141, "?"), (142, "unheard"), (143, docs[0][1]), (144, "THE " * 2000)]


@pytest.mark.parametrize("known", [lexical_search.KNOWN, 10])
def test_ranked_documents(spark, folder, known, monkeypatch):
    docs, items = corpus()
    path = folder(documents=spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int"),
                  benchmark=spark.createDataFrame(items, "item_id long, text string"))
    monkeypatch.setattr(lexical_search.rank_documents, "__defaults__", (10, "doc_id", "item_id", "text", known))
    got = jobs.ranked_documents(spark, path)
    assert got.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect())) == ranking(docs, items)


def test_sums_beyond_doubles_are_exact():
    weights = np.array([[2 ** 33 + 1, 2 ** 33 + 3, 1]])
    impacts = np.array([[999_999], [999_998], [7]])
    assert lexical_search.exact_product(weights, impacts).tolist() == [[sum(int(a) * int(b[0]) for a, b in zip(weights[0], impacts))]]


def alignments(texts):
    """Expected rows, token by token, with each vocabulary's own library."""
    import json

    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    with open(BYTES, encoding="utf-8") as file:
        names = {k: token for token, k in json.load(file)["model"]["vocab"].items()}
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(x): x for x in seen} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in seen)}
    of_b = lambda k: bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
    rows, counts = {}, Counter()
    for key, text in texts:
        ids = [a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")]
        spelled = [[bytes(value[c] for c in names[k]) for k in ids[0]], [of_b(k) for k in ids[1]]]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
            rows[key] = None
            continue
        ends = [np.cumsum([len(t) for t in s]).tolist() for s in spelled]
        links = [(x, y) for x, e, s in zip(ids[0], ends[0], spelled[0]) for y, f, t in zip(ids[1], ends[1], spelled[1])
                 if min(e, f) > max(e - len(s), f - len(t))]
        groups, last = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(k) for k, e in zip(i, o) if last < e <= end) for i, o in zip(ids, ends)))
            last = end
        rows[key] = (len(ids[0]), len(ids[1]), len(groups), links, ";".join(groups))
        counts.update(links)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return {key: (0, 0, 0, 0, 0, 0, "") if row is None else (
        *row[:3], len(row[3]), sum(counts[link] == most[link[1]] for link in row[3]), sum(counts[link] for link in row[3]),
        sha256(row[4].encode()).hexdigest()) for key, row in rows.items()}


def odd_texts():
    draw = random.Random(4)
    letters = list("abcdefghijk ABC  12\n\t.,'éß中́\U0001f600 　 ") + [" the", " it's", "\r\n", "<0x41>", "<|endoftext|>", "</s>"]
    texts = ["".join(draw.choices(letters, k=draw.choice([1, 5, 60]))) for _ in range(250)]
    return texts + ["the same text"] * 100 + [None, "", " ", "   x", "▁ a", "\x00b", "a" * 3000, " " * 1500 + "x" + "\n" * 2500, "word " * 500]


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 40, 0])
def test_token_alignment(spark, folder, frequent, monkeypatch):
    texts = list(enumerate(odd_texts()))
    monkeypatch.setattr(alignment.count_links, "__defaults__", (frequent,))
    got = jobs.token_alignment(spark, folder(documents=spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, links int")))
    assert got.dtypes[1:] == [(n, "bigint") for n in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")] + [("groups_sha256", "string")]
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == alignments(texts)


def test_no_texts(spark, folder):
    path = folder(documents=spark.createDataFrame([], "doc_id long, text string"),
                  benchmark=spark.createDataFrame([(1, "a")], "item_id long, text string"))
    assert jobs.token_alignment(spark, path).collect() == [] == jobs.ranked_documents(spark, path).collect()


def test_windows_are_remembered():
    align = alignment.Aligner(alignment.ByteLevel(BYTES), alignment.Pieces(PIECES))
    first, = align(["some words and some words"])
    assert first[0] == 5 and len(align.known) == 3
    again, = align(["words some and"])
    assert again[0] == 3 and len(align.known) == 3
