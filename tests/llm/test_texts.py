"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from crashlens.llm import byte_pairs, language, mixing, near_duplicates, pages, personal_data, quality, shards

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Made up for the test: nulls, empty and very long texts, repeated rows, several scripts.
ODD = [None, "", " ", "\n\n", "a", "!!!", "x" * 200_000, "word " * 30_000, "é ß 中文 😀", "4111111111111111 4111111111111111", "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, None, None if i % 3 else "s", None) for i, t in enumerate(ODD)]
    # Columns whose names the operators also use.
    return spark.createDataFrame(rows, DOCS).withColumns({"id": F.lit(1), "shard": F.lit("x"), "spans": F.lit(0), "key": F.lit(2)})


@pytest.fixture(scope="module")
def ranks():
    with open(byte_pairs.ranks_path(), "rb") as file:
        return file.read()


def test_tokens_equal_tiktoken_and_decode_back(ranks):
    coder = byte_pairs.BytePairs.from_ranks(ranks)
    other = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    rng = random.Random(1)
    letters = [chr(c) for c in (*range(300), 0x2003, 0x2028, 0x3000, 0x1F600, 0x4E2D, 0x301, 0xB2, 0xBD)]
    texts = [t or "" for t in ODD] + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    texts += ["".join(rng.choice("abcdeinrst '") for _ in range(60)) for _ in range(1000)]
    for text in texts:
        ids = coder.encode(text)
        assert ids == other.encode_ordinary(text)
        assert "".join(byte_pairs.decode_stream(coder, [[i] for i in ids])) == text


def test_token_columns(spark, odd_docs):
    got = odd_docs.select("text", byte_pairs.token_ids(spark, F.col("text")).alias("ids"), byte_pairs.token_digests(spark, F.col("text")).alias("d"))
    assert all(len(r.ids) == r.d.n_tokens and (r.text or len(r.ids) == 0) for r in got.collect())


def _shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_near_duplicates_find_all_similar_pairs(spark):
    rng = random.Random(2)
    base = [[f"w{rng.randrange(5000)}" for _ in range(200)] for _ in range(40)]
    texts = []
    for words in base:
        for changes in (0, 0, 1, 2, 3, 6, 20):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(200)] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(df).collect()}
    sets = [_shingles(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            like = len(sets[i] & sets[j]) / len(sets[i] | sets[j])
            assert like < 0.8 or got[i] == got[j]
            assert like > 0.3 or got[i] != got[j]


def test_near_duplicates_of_copies_at_the_limit(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)
    rng = random.Random(5)
    base, texts = [f"w{i}" for i in range(400)], []
    for _ in range(200):  # each copy is edited by itself, so that most pairs are just below the limit
        copy = list(base)
        for at in rng.sample(range(400), rng.randint(4, 7)):
            copy[at] = f"n{rng.randrange(10**9)}"
        texts.append(" ".join(copy))
    others = [" ".join(f"o{rng.randrange(10**9)}" for _ in range(9)) for _ in range(9000)]  # copies are rare among all texts
    df = spark.createDataFrame(list(enumerate(texts + others)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(df).collect()}
    sets, want = [_shingles(t) for t in texts], list(range(200))
    for i in range(200):
        for j in range(i):
            if want[i] != want[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((want[i], want[j]))
                want = [low if x == high else x for x in want]
    assert 1 < len(set(want)) < 100 and [got[i] for i in range(200)] == want


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    got = {r.doc_id: (r.class_id, r.kept) for r in near_duplicates.near_duplicate_classes(odd_docs).collect()}
    assert len(got) == len(ODD) and got[11] == (10, False) and got[0] == (0, True) and got[5] == (5, True)
    assert near_duplicates.near_duplicate_classes(odd_docs.limit(0)).count() == 0


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain_spans(text):
    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(x) <= 255 for x in found.split("."))
        return kind == "email" or (9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and _luhn(digits))

    return [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(3)
    # Made-up addresses and numbers, glued together at random.
    parts = ["a.b@c.de", "@", "x@y", "1.2.3.4", ".300.1", "4111111111111111", "4111 1111 1111 1111", "+1 (826) 555-4081", "+", " ", "-", "é😀", "12", "word"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 9))) for _ in range(1500)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = personal_data.with_spans(df)
    got = spans.select("doc_id", personal_data.span_list(F.col("checked_spans")).alias("b"), personal_data.span_list(F.col("spans")).alias("s")).collect()
    for r in got:
        assert r.b == ",".join(_plain_spans(texts[r.doc_id]))
        assert set(filter(None, r.b.split(","))) <= set(r.s.split(","))


def test_redaction_finds_numbers_side_by_side(spark):
    rows = [(i, f"call +1 (826) 555-40{i:02d} now or pay with 4111111111111111 please") for i in range(60)]
    rows += [(100, "pay 4111111111111111 4111111111111111 to a@b.cd"), (101, None)]
    df = personal_data.with_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.t for r in df.select("doc_id", personal_data.redact(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert got[100] == "pay <CARD> <CARD> to <EMAIL>" and got[101] is None
    assert got[7] == "call <PHONE> now or pay with <CARD> please"


def test_language_and_quality_on_held_out_documents(spark, sf_mid):
    truth = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    got = language.document_languages(spark, sf_mid).join(truth, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.93
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", "quality")
    got = quality.document_quality(spark, sf_mid).join(labels, "doc_id").where("held_out and quality is not null")
    assert got.agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.93


def test_models_on_odd_rows(spark, odd_docs):
    model = language.train_language_model(spark.createDataFrame([(i, t, x) for i in range(20) for t, x in (("the cat sat", "en"), ("ñandú añejo", "es"))], "id long, text string, lang string"))
    got = [r.g for r in odd_docs.orderBy("doc_id").select(language.predict_language(model, F.col("text")).alias("g")).collect()]
    assert [g.lang == "und" for g in got] == [not re.search(r"[^\W\d_]", t or "") for t in ODD]
    assert all(0 <= g.score <= 1 for g in got)
    assert odd_docs.select(quality.features_of(F.col("text")).alias("x")).where(F.exists("x", F.isnan)).count() == 0
    assert quality.train_quality_model(odd_docs.limit(0).select("id", "text", F.lit(1).alias("quality"))) is None


def test_mixing_shows_all_documents_and_meets_the_limit(spark):
    rows = [(i, "some words here", None, "big" if i % 10 else "small", None) for i in range(2000)] + [(5000, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix_sources(docs, repeats=3.0).groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d")).collect()
    got = {r.source: (r.n, r.d) for r in got}
    assert got["big"] == (1800, 1800) and got["small"][1] == 200 and 200 < got["small"][0] <= 602 and got[None][1] == 1
    sources = spark.createDataFrame([("a", 900), ("b", 100)], "source string, size long")
    assert mixing.mixing_exponent(sources, repeats=3.0) == pytest.approx(0.5, abs=1e-4)
    assert mixing.mixing_exponent(sources, entropy=1.0) == pytest.approx(0.0, abs=1e-3)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_sources_are_weighed_by_text_with_or_without_spaces(spark):
    rows = [(i, "天气很好我们去公园散步", "zh", "plain", None) for i in range(300)] + [(1000 + i, "nice day so we walked to the park", "en", "spaced", None) for i in range(300)]
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS), repeats=3.0)
    assert got.count() == 600 and got.where("mix_block > 0").count() == 0


def test_shards_hold_copies_together_and_equal_bytes(spark, odd_docs):
    rows = [(i, f"text {i % 700} " * (1 + i % 40)) for i in range(3000)] + [(9000 + i, "copy") for i in range(300)]
    got = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=8)
    assert got.groupBy("text_crc32").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    each = got.groupBy("shard").agg(F.sum("size").alias("b"), F.count("*").alias("n"), F.max("slot").alias("m"), F.countDistinct("slot").alias("d")).collect()
    assert all(r.n == r.m + 1 == r.d for r in each) and max(r.b for r in each) < 1.02 * min(r.b for r in each)
    assert shards.assign_shards(odd_docs).count() == len(ODD)


def test_pages_give_the_article(spark):
    # Made-up pages: one host keeps its articles in a div, and one page there has longer comments than text.
    page = '<body><nav><a href="/">Home</a></nav><div class="post-{n}"><h2>Title {n}</h2><p>First &amp; <b>bold</b>part<br>next  line</p></div>{more}<footer>foot</footer>'
    side = '<div class="comments"><p>' + "I disagree. " * 50 + "</p></div><script>var t='</p>';</script>"
    rows = [(n, "http://h.example/x", page.format(n=n, more=side if n == 3 else "<div class='ad'>Buy</div>")) for n in range(6)]
    rows += [(10, None, None), (11, "no url", ""), (12, "http://h.example/y", "<p>only &lt;this")]
    got = {r.page_id: r.text for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[n] == f"Title {n} First & boldpart next line" for n in range(6))
    assert (got[10], got[11], got[12]) == ("", "", "only <this")


# Made-up pages.
LONG = "Many words of a long text. " * 20


@pytest.mark.parametrize("html", [
    "<body><article><h1>Title</h1><p>Lead.</p><div class='body'><p>{}</p></div></article><div><a href='/'>More</a></div>",
    "<body><div class='text'><h1>Title</h1><p>Lead.</p><blockquote>{}</blockquote></div><p>Copyright us</p>",
])
def test_pages_keep_what_is_around_the_longest_part(html):
    html = html.format(LONG)
    assert pages.main_text(html, pages.best_container(pages.parse_page(html))[0]) == f"Title Lead. {LONG.strip()}"


@pytest.mark.parametrize("html", [
    "<body><div class='content with-sidebar'><p>{}</p></div>",
    "<body><div class='content sidebar-left'><p>{}</p></div><p class='notice'>Note</p>",
    "<body><article class='post comments'><p>{}</p></article>",
    "<head><title>Title</title><body><div><p>{}</p></div>",
    "<body><div><p class='notice'>Note<p>{}</p></div>",
    "<body><div><div><form>Name</div><p>{}</p></div>",
])
def test_pages_leave_out_side_elements_only(html):
    assert pages.main_text(html.format(LONG), None) == LONG.strip()


def test_documents_without_any_language_stay(spark, odd_docs):
    got = corpus_pipeline.known_language(spark, odd_docs, "").collect()
    assert sorted(r.doc_id for r in got) == [i for i, t in enumerate(ODD) if re.search(r"[^\W\d_]", t or "")]
    assert all(r.lang is None for r in got)


def test_pipeline_keeps_its_columns_and_drops_copies(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small)
        assert docs.columns == list(corpus_pipeline.COLUMNS), name
    assert os.environ["TOKENIZER_DIR"] and corpus_pipeline.run(spark, sf_small).where("n_tokens = 0").count() == 0
