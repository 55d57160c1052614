"""Corpus operators against brute force on small texts. All texts, credentials and pages here are
made up for the tests."""

from __future__ import annotations

import cProfile
import os
import random
import re
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsimpact.llm import (contamination, extraction, hashing, language, packing, pii, quality, repeats, secrets,
                            set_join, warc)

DOCS = "doc_id long, text string, source string, n int, common boolean"


@pytest.fixture
def store(tmp_path):
    def write(df, name):
        path = str(tmp_path / f"{name}-{uuid.uuid4().hex}")
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    return write


def table(spark, texts, schema=DOCS):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, None, k, None) for k, t in enumerate(texts)], schema)


def words(n, seed):
    draw = random.Random(seed)
    return [f"w{draw.randrange(10 ** 6)}" for _ in range(n)]


def found(df, column, kind="kind"):
    return {r.doc_id: [(s[kind], s["start"], s["end"]) for s in r[column]] for r in df.collect()}


def test_personal_data(spark):
    texts = [None, "", "é mail a.b@c.org, a@b", "ip 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111 or 4111111111111112",
             "call +1 (555) 010-9999", "iban GB82 WEST 1234 5698 7654 32 here", "ssn 123-45-6789", "item 123-45-6789", "1" * 50_000]
    got = found(pii.find_personal_data(table(spark, texts)), "personal_data")
    assert got == {0: [], 1: [], 2: [("email", 7, 16)], 3: [("ip", 3, 13)], 4: [("card", 5, 24)], 5: [("phone", 5, 22)],
                   6: [("iban", 5, 32)], 7: [("national_id", 4, 15)], 8: [], 9: []}


def test_one_word_names_a_list_of_ids(spark):
    # Made-up ids; the last one stands too far from the word.
    texts = ["SSN 123-45-6789, 987-65-4321, " + "x" * 30 + " 123-45-6789", "123-45-6789, 987-65-4321 (SSN)"]
    got = found(pii.find_personal_data(table(spark, texts)), "personal_data")
    assert got == {0: [("national_id", 4, 15), ("national_id", 17, 28)], 1: [("national_id", 0, 11), ("national_id", 13, 24)]}


def test_weak_secrets_need_a_partner(spark):
    key, weak = "AKIA" + "Q7" * 8, "aB3" * 13 + "x"
    texts = [None, f"{weak} alone", f"id {key} with {weak}", f"{key} {'far ' * 100}{weak}", "Password = 'abcdefghijkl' token=short"]
    got = found(secrets.find_secrets(table(spark, texts)), "secrets")
    assert [[s[0] for s in got[k]] for k in range(5)] == [[], [], ["access", "weak_secret"], ["access"], ["assign"]]


def test_secrets_of_an_environment_file(spark):
    # A made-up pair of credentials.
    key, weak = "AKIA" + "Q7" * 8, "aB3" * 13 + "x"
    df = secrets.find_secrets(table(spark, [f"AWS_ACCESS_KEY_ID={key}\nAWS_SECRET_ACCESS_KEY={weak}\nREGION=a"]))
    row = df.select("secrets", secrets.redact(F.col("text"), F.col("secrets")).alias("out")).first()
    assert [s["kind"] for s in row.secrets] == ["access", "weak_secret"]
    assert row.out == "AWS_ACCESS_KEY_ID=[secret]\nAWS_SECRET_ACCESS_KEY=[secret]\nREGION=a"


def test_redaction_keeps_the_rest(spark):
    key = "AKIA" + "Q7" * 8
    df = secrets.find_secrets(table(spark, [f"é {key} b token={'0a' * 10}.", "clean", None]))
    out = [r[0] for r in df.orderBy("doc_id").select(secrets.redact(F.col("text"), F.col("secrets"))).collect()]
    assert out == ["é [secret] b [secret]", "clean", None]


def test_quality_signals_and_votes(spark):
    good = [" ".join(["the", "of", *words(1, k * 99 + j)][j % 3].replace("w", "word").rstrip("0123456789") or "so"
                     for j in range(80)) + f" end{k}" for k in range(3)]
    prose = [" ".join(random.Random(k).choices("the of and river house walked green slowly into a town with people near old".split(), k=90))
             for k in range(40)]
    junk = [" ".join(w + "$$$###" for w in words(90, k)) for k in range(8)]
    signals = quality.with_signals(table(spark, [*prose, *junk, None, "", "x\ny\nx", *good]))
    rows = {r.doc_id: r for r in signals.withColumn("kept", quality.kept(quality.fit_votes(signals))).collect()}
    for k in (*range(48), 50):
        text = rows[k].text
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = [tuple(tokens[i:i + 3]) for i in range(len(tokens) - 2)]
        covered = {i + j for i, w in enumerate(seen) if seen.count(w) > 1 for j in range(3)}
        assert (rows[k].signals.n_words, rows[k].signals.n_repeat_words) == (len(tokens), len(covered))
    assert rows[50].signals.n_dup_lines == 1
    assert not any(rows[k].kept for k in range(40, 51))
    assert sum(rows[k].kept for k in range(40)) >= 38


def test_archives_round_trip(spark, tmp_path):
    mark = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    pages = [(1, "http://a/", "<p>é</p>"), (2, "http://b/\r\nX: y", "<p>é</p>"), (3, None, None), (4, "u", ""),
             (5, "u", "x" * 300 + mark * 40 + "\r\n"), (6, "u", "ü" * 2000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, str(tmp_path / "a"), segment_bytes=700)
    read = warc.read_archives(spark, str(tmp_path / "a")).collect()
    got = {int(r.page_key): (r.record_type, r.refers_to_key, None if r.payload is None else bytes(r.payload).decode()) for r in read}
    assert got == {1: ("response", None, "<p>é</p>"), 2: ("revisit", "1", None), 3: ("response", None, ""),
                   4: ("revisit", "3", None), 5: ("response", None, pages[4][2]), 6: ("response", None, pages[5][2])}


def test_template_texts_are_left_out(spark):
    page = "<body><div class=box>Read more here</div><p>Story {k} &amp; <b>more</b>\n text<p>Same line</p><footer>f</footer>"
    rows = [(k, "http://site/", page.format(k=k)) for k in range(10)] + [(10, None, None), (11, "http://x/", "<nav>n</nav><h1>T</h1>a<br>b")]
    out = extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r.text for r in out.collect()}
    assert got[3].split("\n")[0] == "Story 3 & more text" and "Read more here" not in got[3]
    assert got[10] == "" and got[11] == "T\na b"


def test_copies_of_a_page_are_no_template(spark):
    story = "<body><div id=post-{}><p>The story<p>Its end</div>"
    rows = [(k, f"http://copies/?v={k}", story.format(1)) for k in range(10)]
    rows += [(k, "http://mixed/", story.format(k) if k % 2 else f"<h1>Page {k}</h1>") for k in range(10, 40)]
    rows += [(k, "http://articles/", f"<article><p>Story {k}<p>Same line</article>") for k in range(40, 50)]
    out = extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r.text for r in out.collect()}
    assert all(got[k] == "The story\nIts end" for k in (*range(10), *range(11, 40, 2)))
    assert all(got[k] == f"Story {k}\nSame line" for k in range(40, 50))


def test_classes_do_not_hide_an_article():
    story = "<p>A long story</p><div class=comments>c</div>"
    for page in ("<main class='has-sidebar'>{}</main>", "<article class='post comments-open'>{}</article>",
                 "<article class='post social'>{}</article>", "<div class='content-sidebar-wrap'>x<article>{}</article></div>",
                 "<div class='with-sidebar'>{}</div>", "<div>{}</div><div class=comments><article>c</article></div>"):
        assert extraction.main_text(page.format(story), set()) == "A long story", page
    page = "<article>t</article><div class='content-sidebar-wrap'><article>A long story</article></div>"
    assert extraction.main_text(page, set()) == "t\nA long story"
    assert extraction.main_text("<div class=sidebar>s</div><nav><article>n</article></nav>t", set()) == "t"


def test_what_holds_the_page_is_no_surrounding():
    story = "<p>A long story about a river and a town, told in some words.</p><div class=sidebar>s</div><form>Your mail</form>"
    for page in ("<form action=x>{}</form>", "<form><article>{}</article></form>", "<div class='container sidebar-right'>{}</div>",
                 "<div class='login-enabled'>{}</div>", "<nav>n</nav><form><div class=login>{}</div></form>", "{}"):
        got = extraction.main_text(page.format(story), set())
        assert got.startswith("A long story about a river") and got.count("\n") <= ("article" in page) * 2, page


def test_a_sentence_of_every_story_stays(spark, store):
    page = "<div class=a><p>Menu of the day</p></div><div class=b><p>Story {k}</p><p>Prices may change.</p></div>"
    rows = [(k, "http://site/", page.format(k=k)) for k in range(12)]
    out = extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), store=store)
    assert {r.page_id: r.text for r in out.collect()} == {k: f"Story {k}\nPrices may change." for k in range(12)}


def test_language_by_compression(spark):
    draw = random.Random(1)
    make = lambda parts: " ".join("".join(draw.choices(parts, k=3)) for _ in range(60))
    rows = [(k, make(["ung", "sch", "der"] if k % 2 else ["eau", "que", "les"]), "de" if k % 2 else "fr") for k in range(60)]
    docs = spark.createDataFrame([*rows, (60, None, None), (61, "12 !", "de")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify(docs, language.fit_dictionaries(docs.where("doc_id < 40"))).collect()}
    # Texts from 40 on were not learned from.
    assert sum(got[k].lang_pred == lang for k, _, lang in rows if k >= 40) >= 19
    assert got[60].lang_pred == got[61].lang_pred == "und" and got[61].score == 0


def test_word_ids_are_the_tokenizers():
    encode = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    letters, pick = "aaabeinrstTHÉßøÿ'.,-_<|>0149×÷\"", random.Random(5)
    # Made-up words, and some that plain merging must leave to the tokenizer.
    words = ["".join(pick.choices(letters, k=pick.randint(1, 40))) for _ in range(3000)]
    odd = ["It's we'll I'D", "<|endoftext|> a<|startoftext|>b", "Σίσυφος ΟΔΟΣ", "e\u0301 \u0130x ½ 中文", "a\x1cb\x85c", "", None]
    texts = [" ".join(words), *words[:50], *odd]
    assert list(encode(texts)) == encode.encode([t or "" for t in texts])


def test_plain_words_are_encoded_together():
    encode = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text, profile = " ".join(words(5000, 6)), cProfile.Profile()
    got = profile.runcall(lambda: list(encode([text, None, text])))
    assert got == encode.encode([text, "", text])
    # No Python call for each word, which would cost more than merging it.
    assert sum(entry.callcount for entry in profile.getstats()) < 1000


def test_packing_covers_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    texts = [None, "", "one", "a\x1cb", "Tab\tand <|endoftext|>", *(" ".join(words(n * 7, n)) for n in range(40)), "one"]
    rows = packing.pack(table(spark, texts), path, length=64).collect()
    tokenizer, ids, sequences = Tokenizer.from_file(path), {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += np.frombuffer(bytes(r.ids), "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {k: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for k, t in enumerate(texts)}
    for pieces in sequences.values():
        assert [o for o, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64


def test_repeated_strings(spark, store):
    shared, other = " ".join(words(60, 1)), " ".join(words(60, 2))
    texts = [None, "", "short", f"{shared} a", f"b {shared[5:]}", f"c {other} d {other[:250]}", "ab" * 300, shared[:199], "é" * 150,
             f"x{shared[40:260]}y", "".join(words(90, 3)), "ab" * 300]
    data = [(t or "").encode() for t in texts]
    windows = [x[k:k + 200] for x in data for k in range(len(x) - 199)]
    again = {w for w in windows if windows.count(w) > 1}
    for many in (repeats.MANY, 1):
        repeats.MANY, before = many, repeats.MANY
        try:
            got = {r.doc_id: r for r in repeats.without_repeats(table(spark, texts), store).collect()}
        finally:
            repeats.MANY = before
        for k, x in enumerate(data):
            gone = {b for s in range(len(x) - 199) if x[s:s + 200] in again for b in range(s, s + 200)}
            assert bytes(got[k].kept) == bytes(c for b, c in enumerate(x) if b not in gone)
            assert (got[k].n_removed, got[k].n_spans) == (len(gone), sum(b - 1 not in gone for b in gone))


def test_similar_documents(spark, store, monkeypatch):
    monkeypatch.setattr(set_join, "GROUP", 3)  # so that a small test has common keys
    draw, texts = random.Random(4), [None, "", "one", "One", "two words"]
    for seed, size in ((1, 12), (2, 40), (3, 200)):
        base = words(size, seed)
        for _ in range(14):
            copy = list(base)
            for _ in range(draw.randrange(1 + size // 20)):
                copy[draw.randrange(size)] = f"n{draw.randrange(999)}"
            texts.append(" ".join(copy))
    texts += [" ".join(words(60, k)) for k in range(20, 30)]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = [shingles(t) for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    rows = set_join.similar_documents(table(spark, texts), store, width=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(s), least[k]) for k, s in enumerate(sets)}


def test_benchmark_passages(spark):
    item, edited = words(40, 1), words(40, 1)
    edited[0] = "other"
    texts = [None, "", " ".join([*words(50, 2), *item, *words(9, 3)]), " ".join(edited), " ".join(item[:20]), " ".join(words(99, 4))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (7, " ".join(item))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.first_word for r in contamination.find_passages(table(spark, texts), items).collect()}
    assert got == {(2, 7): 50, (3, 7): 0}
    assert contamination.find_passages(table(spark, texts), items.limit(0)).count() == 0


def test_near_copies_of_repeated_items(spark, monkeypatch):
    text = words(60, 1)
    edited = [*text[:30], "other", *text[31:]]
    # Ten ids of one text, and ten versions of it that differ in their last word.
    items = [(k, " ".join(text)) for k in range(10)] + [(k, " ".join([*text[:-1], f"end{k}"])) for k in range(10, 20)]
    items = spark.createDataFrame(items, "item_id long, text string")
    for size in (contamination.BLOCK_CHARS, 3000):
        monkeypatch.setattr(contamination, "BLOCK_CHARS", size)
        got = contamination.find_passages(table(spark, [" ".join(edited)]), items).collect()
        assert {r.item_id: round(r.similarity, 3) for r in got} == {k: 0.836 if k < 10 else 0.806 for k in range(20)}


def test_no_similar_item_is_overlooked():
    draw, texts = random.Random(7), []
    for seed in range(12):
        base = [*words(8, 99), *words(50, seed)]  # all begin alike
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"n{draw.randrange(9)}"
            texts.append(" ".join(copy))
    sets = [np.unique(hashing.windows(hashing.words([t.encode()])[0], contamination.WIDTH)) for t in texts]
    value, n = np.unique(np.concatenate([np.unique(s) for s in {tuple(s): s for s in sets}.values()]), return_counts=True)
    items = contamination.Items(texts, value[n > 1], n[n > 1])
    for own in sets:
        weights = items.weights(own)
        similar = set()
        for k, other in enumerate(sets):
            both, either = np.intersect1d(own, other), np.union1d(own, other)
            if max(len(both) / len(either), items.weights(both).sum() / items.weights(either).sum()) >= 0.8:
                similar.add(k)
        assert similar <= set(items.near(own, weights, 0.8).tolist())
    assert not len(items.near(np.sort(hashing.mix(np.arange(50, dtype=np.uint64))), np.ones(50), 0.8))


def test_empty_tables(spark, store):
    none = table(spark, ["a"]).limit(0)
    assert set_join.similar_documents(none, store).count() == repeats.without_repeats(none, store).count() == 0
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert quality.fit_votes(quality.with_signals(none)) and language.fit_dictionaries(none.withColumn("lang", F.lit("x"))) == {}
