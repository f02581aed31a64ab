"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Patterns propose overlapping spans with high recall.  Spans that pass the
checks of their kind (Luhn sum, count of digits, size of parts) are always
reported.  A pattern can also swallow too much, such as two card numbers side
by side, and then fails its check; tighter patterns propose the parts, and
boosted trees judge them by format and context.  The trees learn from the
spans whose check settles them, and the threshold of each kind is set on a
held-out part of those.

All work on texts is done by built-in functions; only the trees' few thousand
training rows are fitted in numpy, and the trees are then applied as an
expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import read

KINDS = ("email", "ip", "card", "phone")
#: What each kind looks like.  The look-behinds start a match only where a run of its characters starts or the
#: last match ended; that finds the same spans and keeps long runs from being read again from each character.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Usual ways to write the number, for spans inside longer ones.
TIGHT = {
    "card": r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[\x20.-]?)?\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
SPANS = "array<struct<start:int,end:int,found:string,before:string,after:string>>"
#: Spans put together at a time.
CHUNK = 256
FEATURES = ("length", "digits", "luhn", "plus", "brackets", "dots", "gaps", "before", "after")
#: Documents with numbers that training reads at most, about.
TRAIN_DOCUMENTS = 20_000
TREES, RATE = 30, 0.3
PRECISION = 0.95  # of spans above the threshold, on the held-out part
#: What stands for a span in a redacted text.
MARKS = {kind: f"<{kind.upper()}>" for kind in KINDS}


def _found(text: Column, pattern: str) -> Column:
    """All matches of a pattern: array of (start, end, found, before, after), in code points, end exclusive."""
    parts, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast(SPANS)
    steps = F.zip_with(
        F.slice(parts, 1, F.size(found)),
        F.zip_with(found, F.slice(parts, 2, F.greatest(F.size(found), F.lit(1))), lambda f, a: F.struct(f.alias("f"), F.left(a, F.lit(1)).alias("a"))),
        lambda p, m: F.struct(F.length(p).alias("skip"), F.right(p, F.lit(1)).alias("b"), m["f"].alias("f"), m["a"].alias("a")),
    )

    def add(done: Column, m: Column) -> Column:
        start = done["at"] + m["skip"]
        end = start + F.length(m["f"])
        span = F.struct(start.alias("start"), end.alias("end"), m["f"].alias("found"), m["b"].alias("before"), m["a"].alias("after"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(span)).alias("out"))

    def add_chunk(done: Column, chunk: Column) -> Column:
        own = F.aggregate(chunk, F.struct(done["at"].alias("at"), empty.alias("out")), add)
        return F.struct(own["at"].alias("at"), F.concat(done["out"], F.array(own["out"])).alias("out"))

    # Each step copies the spans before it, so only those of one chunk are in its way.
    def chunks(steps: Column) -> Column:
        last = F.floor(F.greatest(F.size(steps) - 1, F.lit(0)) / CHUNK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(steps, i * CHUNK + 1, F.lit(CHUNK)))

    # In an array of one, the steps are worked out once and not for each chunk.
    dealt = F.get(F.transform(F.array(steps), chunks), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("out"))
    all_ = F.aggregate(dealt, start, add_chunk, lambda done: F.flatten(done["out"]))
    return F.when(text.rlike(pattern), all_).otherwise(empty)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    n = F.length(_digits(found))
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda x: F.coalesce(x.try_cast("long") <= 255, F.lit(False)))
    if kind == "card":
        return n.between(13, 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def _side(char: Column) -> Column:
    return F.when(char.rlike(r"\p{L}"), 2).when(char.rlike("[0-9]"), 3).when(char.rlike(r"\S"), 1).otherwise(0)


def _features(span: Column) -> list[Column]:
    found = span["found"]
    count = lambda chars: F.length(found) - F.length(F.regexp_replace(found, f"[{chars}]", ""))
    values = (
        F.length(found), count("0-9"), F.call_function("luhn_check", _digits(found)).cast("int"), found.startswith("+").cast("int"),
        count("()"), count("."), count(r"\x20-"), _side(span["before"]), _side(span["after"]),
    )
    return [x.cast("int").alias(name) for x, name in zip(values, FEATURES, strict=True)]


@dataclass
class Trees:
    """Boosted trees of two levels: (feature, cut, (feature, cut, low, high) twice); a row goes low if at most the cut."""

    start: float
    trees: list
    threshold: float = 1.0

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        for feature, cut, *sides in self.trees:
            low, high = (np.where(rows[:, f] <= c, a, b) for f, c, a, b in sides)
            total += np.where(rows[:, feature] <= cut, low, high)
        return 1 / (1 + np.exp(-total))

    def column(self, values: list[Column]) -> Column:
        """The same score as an expression."""
        total = F.lit(float(self.start))
        for feature, cut, *sides in self.trees:
            low, high = (F.when(values[f] <= c, float(a)).otherwise(float(b)) for f, c, a, b in sides)
            total += F.when(values[feature] <= cut, low).otherwise(high)
        return 1 / (1 + F.exp(-total))


def _best_cut(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[int, float, float, float]:
    """The feature and cut that lower the loss most, and the value of either side."""
    value = lambda s, b: -RATE * s / (b + 1)
    best = (0.0, 0, np.inf, value(slope.sum(), bend.sum()), 0.0)
    for f in range(rows.shape[1]):
        for cut in np.unique(rows[:, f])[:-1]:
            low = rows[:, f] <= cut
            s, b = slope[low].sum(), bend[low].sum()
            t, c = slope[~low].sum(), bend[~low].sum()
            gain = s * s / (b + 1) + t * t / (c + 1) - (s + t) ** 2 / (b + c + 1)
            if gain > best[0] + 1e-9:
                best = (gain, f, float(cut), value(s, b), value(t, c))
    return best[1:]


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> Trees | None:
    """Boosted trees on four fifths of the rows and a threshold on the rest.

    Where all rows have label 1, everything passes; where none has, there is no model.
    """
    if labels.all():
        return Trees(1.0, [], 0.5)
    if not labels.any():
        return None
    held = np.arange(len(rows)) % 5 == 0
    if min(len(set(labels[held])), len(set(labels[~held]))) < 2:
        held[:] = True  # too few to set any aside
        x, y = rows, labels
    else:
        x, y = rows[~held], labels[~held]
    model = Trees(float(np.log(y.mean() / (1 - y.mean()))), [])
    for _ in range(TREES):
        p = model.score(x)
        slope, bend = p - y, p * (1 - p)
        feature, cut, *_ = _best_cut(x, slope, bend)
        low = x[:, feature] <= cut
        sides = [_best_cut(x[s], slope[s], bend[s]) if s.any() else (0, np.inf, 0.0, 0.0) for s in (low, ~low)]
        model.trees.append((feature, cut, *sides))
    order = np.argsort(-model.score(rows[held]), kind="stable")
    precise = np.cumsum(labels[held][order]) / np.arange(1, len(order) + 1) >= PRECISION
    model.threshold = float(model.score(rows[held])[order][np.flatnonzero(precise)[-1]]) if precise.any() else 1.0
    return model


def train_span_models(docs: DataFrame, key: str = "doc_id", text: str = "text") -> dict[str, Trees | None]:
    """Trees for card and phone numbers from a sample of about TRAIN_DOCUMENTS texts, chosen by a hash of the key.

    A span that the kind's pattern matches as a whole is labelled by the kind's check.
    """
    count = docs.count()
    dice = F.pmod(F.xxhash64(F.col(key), F.lit("spans")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    some = docs.where(dice < min(1.0, TRAIN_DOCUMENTS / max(count, 1)))
    models = {}
    for kind in TIGHT:
        spans = some.select(F.explode(_found(F.col(text), PATTERNS[kind])).alias("span")).where(F.length("span.found") > 5)
        seen = spans.select(*_features(F.col("span")), _valid(kind, F.col("span.found")).cast("int").alias("valid"))
        # Equal rows carry no more than their count; few different ones exist.
        got = sorted(tuple(r) for r in seen.groupBy(*seen.columns).count().collect())
        rows = np.repeat(np.array([r[:-1] for r in got]).reshape(len(got), len(FEATURES) + 1), [min(r[-1], 50) for r in got], axis=0)
        rows = np.random.default_rng(5).permutation(rows)
        models[kind] = fit_trees(rows[:, :-1], rows[:, -1]) if len(rows) else None
    return models


def _slim(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _checked(text: Column, kind: str) -> Column:
    """The pattern's spans that pass the check of the kind."""
    has_digits = text.rlike("[0-9]")
    needs = {"email": text.contains("@"), "phone": text.contains("+") & has_digits}.get(kind, has_digits)
    spans = F.filter(_found(text, PATTERNS[kind]), lambda s: _valid(kind, s["found"]))
    return F.when(needs, _slim(spans, kind)).otherwise(_slim(F.array().cast(SPANS), kind))


def _likely(text: Column, kind: str, model: Trees, checked: Column) -> Column:
    """Spans of the tight pattern that the trees accept and that overlap no checked one."""

    def accept(span: Column) -> Column:
        known = F.exists(checked, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return ~known & _valid(kind, span["found"]) & (model.column(_features(span)) >= model.threshold)

    return _slim(F.filter(_found(text, TIGHT[kind]), accept), kind)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def with_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", models: dict[str, Trees | None] | None = None) -> DataFrame:
    """`docs` with `checked_spans` and `spans`; a null text has none.

    Columns of these names, and those whose names begin with `_spans_of_` or `_more_spans_of_`, are replaced.
    """
    models = train_span_models(docs, key, text) if models is None else models
    whole = F.coalesce(F.col(text), F.lit(""))
    # Columns of their own, so that each is worked out once.
    own = docs.withColumns({f"_spans_of_{kind}": _checked(whole, kind) for kind in KINDS})
    more = {f"_more_spans_of_{kind}": _likely(whole, kind, model, F.col(f"_spans_of_{kind}")) for kind, model in models.items() if model}
    own = own.withColumns(more)
    all_ = [F.array_sort(F.concat(f"_spans_of_{k}", f"_more_spans_of_{k}")) if f"_more_spans_of_{k}" in more else F.col(f"_spans_of_{k}") for k in KINDS]
    own = own.withColumns({"checked_spans": F.concat(*(f"_spans_of_{k}" for k in KINDS)), "spans": F.concat(*all_)})
    return own.drop(*(f"_spans_of_{k}" for k in KINDS), *more)


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by the mark of its kind; of overlapping spans the first mark stands for all."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    marks = F.create_map(*[F.lit(x) for pair in MARKS.items() for x in pair])

    def add(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        kept = F.when(fresh, F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), marks[s["kind"]])).otherwise("")
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], F.array(kept)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    finish = lambda done: F.concat(F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, add, finish)).otherwise(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = with_spans(read(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("checked_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return docs.select(
        "doc_id", *counts, F.sha2(span_list(F.col("checked_spans")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )
