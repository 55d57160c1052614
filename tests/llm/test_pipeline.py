"""Each stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)], SCHEMA)


def prose(seed, n=120):
    draw = random.Random(seed)
    return " ".join(draw.choices("the of and river house walked green slowly into a town with people near old light".split(), k=n - 20)
                    + [f"word{draw.randrange(10 ** 6)}" for _ in range(20)])


def test_only_credentials_are_redacted(spark):
    # Made-up credentials beside ordinary numbers, commits and links.
    clean = "Order 1234567890123456 shipped, see https://example.org/track and commit 0123456789abcdef0123."
    texts = [clean, None, "", f"{clean} token={'0a' * 10} https://example.org/a", "id AKIA" + "Q7" * 8 + " with " + "aB3" * 13 + "x."]
    out = {r.doc_id: r for r in pipeline.without_secrets(spark, documents(spark, texts), "").collect()}
    assert [out[k].text for k in range(5)] == [clean, None, "", f"{clean} [secret] https://example.org/a", "id [secret] with [secret]."]
    assert all(out[k].n_chars == len(out[k].text) for k in (0, 2, 3, 4))


def test_near_duplicates_leave_one(spark):
    base = prose(1).split()
    copies = [" ".join(base[:60] + [f"new{k}"] + base[61:]) for k in range(5)]
    docs = documents(spark, [*copies, copies[0], prose(2), None, "", "", "short text", "short text"])
    assert sorted(r.doc_id for r in pipeline.without_near_duplicates(spark, docs, "").collect()) == [0, 6, 7, 8, 9, 10]


def test_benchmark_passages_go(spark, tmp_path):
    item = prose(3, 60)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, [prose(4), f"{prose(5)} {item} {prose(6)}", None, ""])
    assert sorted(r.doc_id for r in pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect()) == [0, 2, 3]


def test_junk_goes(spark):
    docs = documents(spark, [*[prose(k) for k in range(40)], "too short", None, "$$$ ### " * 100])
    kept = {r.doc_id for r in pipeline.good_quality(spark, docs, "").collect()}
    assert kept <= set(range(40)) and len(kept) >= 38


def test_every_token_is_packed_once(spark):
    docs = documents(spark, [prose(1), None, "", prose(2, 9000)])
    pieces = pipeline.sequences(spark, docs, "").collect()
    for key in range(4):
        own = sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == key)
        assert [s for s, _, _ in own] == [sum(n for _, n, _ in own[:k]) for k in range(len(own))]
        assert sum(n for _, n, _ in own) == own[0][2]
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 4096
