"""Personal data in texts, found by patterns and by labelers that vote.

Four patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; what they find always counts.  Other number-like passages are only
candidates.  Three labelers vote on every candidate and every pattern match, or
abstain: its shape, the cue words before it (a gazetteer in four languages), and
its length in context.  Expectation-maximisation estimates from the votes alone
how reliable each labeler is and how likely each combination of votes means
personal data.  With these likelihoods as soft labels, a naive Bayes classifier
over a span's features is fitted, and it decides which candidates are added.

The corpus is counted by combination of votes and features, of which there are
at most a few hundred; the two fits need nothing but those counts.  Everything that touches
texts is a built-in column expression.

A null text counts as empty and has no spans.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_ops.llm import spans

KINDS = ("email", "ip", "card", "phone", "number")

# A match starts where a run of its characters starts, or right after the match before it.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]"
         r"[A-Za-z0-9.-]*?(?=\.\.|\.?(?![A-Za-z0-9.-]))")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
DIGIT_RUN = r"[0-9][0-9\x20-]*?(?=[\x20-]{2}|[\x20-]?(?![0-9\x20-]))"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"(?<![0-9A-Za-z.+@_/-])\(?[0-9][0-9\x20().-]*[0-9](?![0-9A-Za-z@_/%-])"

CUES = ("phone|telephone|tel|mobile|call|fax|contact|mail|email|card|account|iban|ssn|passport|ip|"
        "telefon|handy|konto|karte|ausweis|téléphone|portable|compte|carte|teléfono|móvil|cuenta|tarjeta|dni")
OTHER_CUES = ("version|license|licence|copyright|page|chapter|section|figure|table|isbn|issn|year|price|total|"
              "seite|kapitel|jahr|preis|chapitre|année|prix|página|capítulo|año|precio")
CONTEXT = 30
VOTES, FEATURES = ("shape", "cue", "length"), ("form", "cue", "digit_class", "separators")
ROUNDS = 50
# How sure the classifier must be to add a candidate.
CONFIDENCE = 0.9


def base_spans(text: Column) -> Column:
    """What the four patterns find, by kind and then by start."""
    card = lambda v: F.length(spans.digits(v)).between(16, 19) & F.call_function("luhn_check", spans.digits(v))
    parts = r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"
    return F.concat(
        F.when(text.contains("@"), spans.find(text, "email", EMAIL)).otherwise(F.array().cast(f"array<{spans.SPAN}>")),
        spans.find(text, "ip", IP, lambda v: v.rlike(parts)),
        spans.find(text, "card", DIGIT_RUN, card),
        F.when(text.contains("+"), spans.find(text, "phone", PHONE, lambda v: F.length(spans.digits(v)).between(8, 15)))
        .otherwise(F.array().cast(f"array<{spans.SPAN}>")))


def candidates(text: Column, base: Column) -> Column:
    """Number-like passages of seven or more digits that no base span touches."""
    found = spans.find(text, "number", NUMBER, lambda v: F.length(spans.digits(v)) >= 7)
    return F.filter(found, lambda s: ~spans.overlaps(s, base))


def _judged(text: Column, span: Column) -> Column:
    """A span with its votes (1 personal, 0 not, null abstains) and features."""
    value, kind = span["value"], span["kind"]
    number = F.length(spans.digits(value))
    before = F.lower(F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT))))
    cue = (F.when(before.rlike(rf"(?<!\p{{L}})({CUES})(?!\p{{L}})"), 1)
           .when(before.rlike(rf"(?<!\p{{L}})({OTHER_CUES})(?!\p{{L}})"), 0))
    date = value.rlike(r"^(19|20)[0-9]{2}[ .-]?[0-9]{1,2}[ .-]?[0-9]{1,2}$|^[0-9]{1,2}[.-][0-9]{1,2}[.-](19|20)[0-9]{2}$")
    grouped = value.rlike(r"^\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$")
    shape = (F.when(kind != "number", 1).when(date, 0).when(grouped, 1).when(~value.rlike("[ ()-]"), 0))
    length = F.when(kind == "email", None).when(number.between(9, 12), 1).when((number < 9) | (number > 19), 0)
    form = F.when(kind != "number", kind).when(grouped, "grouped").when(date, "date").otherwise("run")
    separators = F.least(F.length(value) - number, F.lit(4))
    return F.struct(span.alias("span"), shape.alias("shape"), cue.alias("cue"), length.alias("length"),
                    form.alias("form"), F.least(F.floor(number / 3), F.lit(7)).cast("int").alias("digit_class"),
                    separators.alias("separators"))


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds of personal data: ``prior`` plus one weight for each feature's value."""

    prior: float
    weights: dict[str, dict[str, float]]
    reliability: dict[str, float]

    def log_odds(self, judged: Column) -> Column:
        total = F.lit(self.prior)
        for feature, values in self.weights.items():
            if values:
                table = F.create_map(*(F.lit(x) for pair in values.items() for x in pair))
                total = total + F.coalesce(table[F.coalesce(judged[feature].cast("string"), F.lit("none"))], F.lit(0.0))
        return total


def _estimate(cells: list[tuple[dict, int]]) -> tuple[dict[str, dict[int, float]], list[float]]:
    """Expectation-maximisation over combinations of votes: each labeler's reliability, and each cell's likelihood."""
    right = {v: {1: 0.8, 0: 0.8} for v in VOTES}
    share, likely = 0.5, [0.5] * len(cells)
    for _ in range(ROUNDS):
        for i, (cell, _) in enumerate(cells):
            yes, no = share, 1 - share
            for v in VOTES:
                if cell[v] is not None:
                    yes *= right[v][1] if cell[v] == 1 else 1 - right[v][1]
                    no *= right[v][0] if cell[v] == 0 else 1 - right[v][0]
            likely[i] = yes / (yes + no)
        total = sum(n for _, n in cells)
        share = (sum(n * p for (_, n), p in zip(cells, likely, strict=True)) + 1) / (total + 2)
        for v in VOTES:
            for truth in (1, 0):
                weight = [(c[v], n * (p if truth else 1 - p)) for (c, n), p in zip(cells, likely, strict=True) if c[v] is not None]
                # eight imagined votes at 0.8 keep a labeler from being trusted or distrusted without evidence
                right[v][truth] = (sum(w for vote, w in weight if vote == truth) + 6.4) / (sum(w for _, w in weight) + 8)
    return right, likely


def fit(docs: DataFrame) -> SpanClassifier:
    """Estimate the labelers' reliability on all texts and fit the span classifier to it."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = (docs.select(text.alias("text")).where(F.col("text").rlike("[0-9@]")).withColumn("base", base_spans(F.col("text")))
            .select("text", F.concat("base", candidates(F.col("text"), F.col("base"))).alias("all"))
            .where(F.size("all") > 0)
            .select(F.explode(F.transform("all", lambda s: _judged(F.col("text"), s))).alias("judged")))
    names = [*dict.fromkeys((*VOTES, *FEATURES))]
    cells = [({k: r[k] for k in names}, r["count"]) for r in
             rows.select(*(F.col("judged")[k].alias(k) for k in names)).groupBy(*names).count().collect()]
    cells.sort(key=lambda c: str(c))
    right, likely = _estimate(cells)
    both = [1 + sum(n * p for (_, n), p in zip(cells, likely, strict=True)), 1 + sum(n * (1 - p) for (_, n), p in zip(cells, likely, strict=True))]
    # one imagined span of each value, divided as all spans are, keeps rare values from deciding alone
    sums = {k: defaultdict(lambda: [both[0] / sum(both), both[1] / sum(both)]) for k in FEATURES}
    for (cell, n), p in zip(cells, likely, strict=True):
        for k in FEATURES:
            pair = sums[k]["none" if cell[k] is None else str(cell[k])]
            pair[0] += n * p
            pair[1] += n * (1 - p)
    prior = math.log(both[0] / both[1])
    weights = {k: {value: math.log(yes / no) - prior for value, (yes, no) in sorted(found.items())} for k, found in sums.items()}
    return SpanClassifier(prior, weights, {v: (r[1] + r[0]) / 2 for v, r in right.items()})


def with_spans(docs: DataFrame, model: SpanClassifier, base: str = "base_spans", every: str = "all_spans") -> DataFrame:
    """``docs`` with two more columns: the base spans, and all spans including the added ones."""
    text = F.coalesce(F.col("text"), F.lit(""))
    least = math.log(CONFIDENCE / (1 - CONFIDENCE))
    found = docs.withColumn(base, base_spans(text))
    added = F.transform(F.filter(F.transform(candidates(text, F.col(base)), lambda s: _judged(text, s)),
                                 lambda j: model.log_odds(j) >= least), lambda j: j["span"])
    return found.withColumn(every, F.concat(base, added))


def redact(docs: DataFrame, model: SpanClassifier) -> DataFrame:
    """The rows of ``docs`` with personal data in ``text`` replaced by its kind in angle brackets."""
    columns = docs.columns
    free = [f"_{k}_{'_'.join(columns)}" for k in ("base", "all")]
    return with_spans(docs, model, *free).withColumn("text", spans.redact(F.col("text"), F.col(free[1]))).select(*columns)
