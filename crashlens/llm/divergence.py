"""Texts that look unlike their language: rules on distributions of characters and common words.

A language's reference is the share of each class of characters, and of each of
its commonest words, over all its texts that pass the base rule.  A text is
turned away if the Jensen-Shannon distance of its own shares from those of its
language is too large: tables, lists of names and garbled texts have few of the
little words that hold sentences together, or too many signs.  Shares of a few
words say nothing, so shorter texts are judged by the base rule alone.

The base rule turns away texts of fewer than LEAST_WORDS words and those that
repeat passages.  All is done by built-in functions, one text at a time but for
the references, which are a few numbers a language.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import Scratch, read

SPACE = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 10
#: Words in passages found twice or more may make up this percentage of a text.
MOST_REPEATED = 20
PASSAGE_WORDS = 5
#: Texts with fewer words are not compared with references.
COMPARED_WORDS = 20
#: Jensen-Shannon distances (0 to 1) up to which a text is kept.
MOST_CHARACTERS_APART, MOST_WORDS_APART = 0.3, 0.45
#: Words in a reference.  More are tracked while counting, with an error of at most about 1 in TRACKED of all words.
COMMON_WORDS, TRACKED = 30, 10_000
#: A language has a reference if at least this share of all texts is in it, which bounds their number.
LEAST_SHARE = 0.001
#: Classes of characters besides letters, white space and all others.
CLASSES = {"digit": r"\p{N}", "stop": r""".,;:!?'"()\-"""}
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count(text: Column, chars: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{chars}]+", ""))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def jensen_shannon(p: Column, q: Column) -> Column:
    """The distance of two distributions, given as arrays of counts or shares: 0 if equal, 1 if nothing is in common.

    It is null if either has only zeros.
    """
    part = lambda x, both: F.when(x > 0, x * F.log2(2 * x / both)).otherwise(0.0)

    def distance(sums: Column) -> Column:
        shares = F.zip_with(p, q, lambda x, y: F.struct((x / sums["p"]).alias("p"), (y / sums["q"]).alias("q")))
        apart = F.transform(shares, lambda x: part(x["p"], x["p"] + x["q"]) + part(x["q"], x["p"] + x["q"]))
        return F.when(sums["p"].isNotNull() & sums["q"].isNotNull(), F.sqrt(F.greatest(_sum(apart) / 2, F.lit(0.0))))

    # In an array of one, the sums are worked out once and not for each entry.
    sums = F.array(F.struct(F.nullif(_sum(p), F.lit(0.0)).alias("p"), F.nullif(_sum(q), F.lit(0.0)).alias("q")))
    return F.get(F.transform(sums, distance), F.lit(0))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def common_words(docs: DataFrame) -> DataFrame:
    """lang and `common`, its commonest words in order of the alphabet, from rows (lang, text)."""
    words = docs.where("lang IS NOT NULL").select("lang", F.explode(_words(F.col("text"))).alias("word"))
    top = words.groupBy("lang").agg(F.expr(f"approx_top_k(word, {COMMON_WORDS}, {TRACKED})").alias("top"))
    sizes = docs.groupBy("lang").agg(F.count("*").alias("texts"))
    enough = sizes.join(docs.agg((LEAST_SHARE * F.count("*")).alias("least"))).where("texts >= least")
    return top.join(enough, "lang", "left_semi").select("lang", F.sort_array(F.transform("top", lambda x: x["item"])).alias("common"))


def _measured(docs: DataFrame, common: dict[str, list[str]]) -> DataFrame:
    """BASE of `docs` (id, lang, text), and counts of characters by class and of common words, the last for all others.

    A text in no language of `common` is taken to be in the one of whose common words it has most.  What several
    expressions need is a column of its own, so that it is worked out once.  Write the result before filtering it:
    Spark would move the filter, and with it all expressions, in front of these columns.
    """
    whole = F.coalesce(F.col("text"), F.lit(""))
    own = docs.select("id", "lang", "text", _words(F.col("text")).alias("words")).withColumns({
        "hashes": F.transform("words", lambda w: F.xxhash64(w)),
        "little": F.filter("words", lambda w: w.isin(sorted({w for words in common.values() for w in words}))),
        "lines": F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "signs": F.regexp_replace(whole, r"[a-z\p{L}\x20\x09-\x0D]+", ""),
        "n_words": F.size("words").cast("long"), "word_chars": F.length(F.array_join("words", "")).cast("long"),
    })
    places = F.sequence(F.lit(0), F.col("n_words").cast("int") - PASSAGE_WORDS)
    passage = lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(PASSAGE_WORDS)))
    lists = F.array(*(F.struct(F.lit(lang).alias("lang"), F.lit(words).alias("common")) for lang, words in sorted(common.items())))
    named = F.filter(lists, lambda x: x["lang"] == F.col("lang"))
    held = F.transform(lists, lambda x: F.struct(F.size(F.filter("little", lambda w: F.array_contains(x["common"], w))).alias("n"), x.alias("x")))
    own = own.withColumns({
        "passages": F.when(F.col("n_words") >= PASSAGE_WORDS, F.transform(places, passage)).otherwise(F.array().cast("array<long>")),
        "like": F.when(F.size(named) > 0, F.get(named, F.lit(0))).otherwise(F.array_max(held)["x"]) if common else F.lit(None).cast("struct<lang:string,common:array<string>>"),
    })
    # Only texts that have a passage twice need its places.
    twice = F.size(F.array_distinct("passages")) < F.size("passages")
    own = own.withColumns({
        "placed": F.when(twice, F.sort_array(F.transform("passages", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))),
        "found": F.array_remove(F.transform("little", lambda w: F.array_position("like.common", w)), 0),
    })
    beside = F.zip_with("placed", F.slice("placed", 2, F.size("placed")), lambda a, b: F.when(a["x"] == b["x"], F.array(a["i"], b["i"])))
    own = own.withColumn("again", F.sort_array(F.array_distinct(F.flatten(F.filter(beside, lambda x: x.isNotNull())))))
    covered = F.zip_with("again", F.slice("again", 2, F.size("again")), lambda a, b: F.least(F.coalesce(b - a, F.lit(PASSAGE_WORDS)), F.lit(PASSAGE_WORDS)))
    classes = [_count(F.col("signs"), chars) for chars in CLASSES.values()]
    others = F.length("signs") - reduce(Column.__add__, classes)
    chars = [*classes, others, F.col("word_chars") - F.length("signs"), F.length(whole) - F.col("word_chars")]
    counts = [F.size("found") - F.size(F.array_remove("found", k)) for k in range(1, COMMON_WORDS + 1)]
    doubles = lambda values: F.array(*(x.cast("double") for x in values))
    return own.select(
        "id", "lang", F.col("like.lang").alias("like"), "n_words", "word_chars", _count(F.col("signs"), "#*$%&|<>").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0)).cast("long").alias("n_repeat_words"),
        doubles(chars).alias("chars"), doubles([*counts, F.col("n_words") - F.size("found")]).alias("words"),
    )


def judge(docs: DataFrame, key: str = "doc_id", lang: str = "lang", text: str = "text") -> DataFrame:
    """The key, BASE, base_failed, characters_apart, words_apart (distances from the language's reference) and kept.

    Words are separated by ASCII white space.  word_chars counts their characters, n_symbols the characters #*$%&|<>,
    n_dup_lines the lines with a word that equal an earlier line, and n_repeat_words the words in passages of
    PASSAGE_WORDS words that the text has twice or more.  A null or empty text fails the base rule.  Distances are null for texts of fewer than COMPARED_WORDS words, and
    where no text with a language passes the base rule; such texts are kept if they pass it.  Columns besides the three are left out.
    """
    scratch = Scratch(docs.sparkSession, "divergence")
    rows = docs.select(F.col(key).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    common = {r.lang: r.common for r in common_words(rows).collect()}  # at most 1 / LEAST_SHARE rows
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = scratch.save(_measured(rows, common).withColumn("base_failed", base_failed), "measured")
    sizes = {"chars": len(CLASSES) + 3, "words": COMMON_WORDS + 1}
    sums = [F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(n))).alias(f"{name}_of_all") for name, n in sizes.items()]
    references = measured.where("NOT base_failed AND lang = like").groupBy("like").agg(*sums)
    joined = measured.join(F.broadcast(references), "like", "left")
    long = F.col("n_words") >= COMPARED_WORDS
    apart = joined.withColumns({
        "characters_apart": F.when(long, jensen_shannon(F.col("chars"), F.col("chars_of_all"))),
        "words_apart": F.when(long, jensen_shannon(F.col("words"), F.col("words_of_all"))),
    })
    far = (F.col("characters_apart") > MOST_CHARACTERS_APART) | (F.col("words_apart") > MOST_WORDS_APART)
    return apart.select(
        F.col("id").alias(key), *BASE, "base_failed", "characters_apart", "words_apart", (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept")
    )


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the rules, and what they were measured by."""
    return judge(read(spark, folder, "documents"))
