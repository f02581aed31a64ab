"""Broken and deeply nested pages, and texts with very many numbers; all made up for the test."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from crashlens.llm import pages, personal_data

PIECES = """<![foo[ ]]> <! < > </ <div> </div> <p> </p> <a_href=x> text <table> <td> </table> <!-- --> <?php &amp; &#x; & " ' <script> </script>
<head> <body> <![CDATA[ <!DOCTYPE [ <title> <textarea> <svg> <div_class="ad_x"> /> é""".split()


def test_no_page_raises():
    rng = random.Random(1)
    for _ in range(5000):
        html = "".join(rng.choice(PIECES).replace("_", " ") for _ in range(rng.randrange(30)))
        pages.main_text(html, rng.choice((None, "body", "body div")))
    assert pages.main_text("<p>one</p><![foo[ two ]]><p>three</p>", None) == "one three"


def test_deep_pages_take_no_time():
    start = time.monotonic()
    assert pages.main_text("<div>a " * 6000, None) == " ".join("a" * 6000)
    assert time.monotonic() - start < 5


def test_only_the_article_stays():
    article = "<div>A long article about things.</div>"
    assert pages.main_text(f"<body>{article}<div>Copyright us</div></body>", "body div") == "A long article about things."
    assert pages.main_text(f"<body>{article}<div>Copyright us</div></body>", None) == "A long article about things."
    parts = '<p>One.</p><p class="share-price">Two.</p><div class="search-results">Three.</div><div class="share-buttons">Four</div>'
    assert pages.main_text(f"<article>{parts}</article>", None) == "One. Two. Three."


def test_texts_full_of_numbers(spark):
    text = " ".join(f"10.0.{i % 256}.1" for i in range(30_000))
    rows = spark.createDataFrame([(1, text), (2, "no 1.2.3.4")], "doc_id long, text string").withColumn("_email", F.lit("mine"))
    start = time.monotonic()
    got = {r.doc_id: r for r in personal_data.with_spans(rows, models={}).collect()}
    assert time.monotonic() - start < 60
    found = [text[s.start : s.end] for s in got[1].checked_spans if s.kind == "ip"]
    assert found == text.split() and got[2]._email == "mine"
    assert personal_data.with_spans(rows.limit(0), models={}).collect() == []
