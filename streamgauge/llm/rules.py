"""Quality rules: text statistics and a learned, readable list of conditions on them.

The list is learned from labelled documents by sequential covering: grow a conjunction of thresholds
that separates bad documents from good ones, prune it on rows that growing did not see, set aside
what it covers and go on. It becomes one ordered conditional expression, so applying it costs
nothing beside the statistics. Everything on documents is built of SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.llm.samples import bounded_sample
from streamgauge.operators.settle import settle

#: Characters that count as symbols: mark-up, currency and table rules rather than punctuation.
SYMBOLS = "#*$%&|<>"
#: What rules may look at: sizes as shares of the text, so that a threshold suits texts of any length.
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "mean_word_length": "word_chars / n_words",
    "repeat_share": "n_repeat_words / n_words",
    "dup_lines_per_word": "n_dup_lines / n_words",
    "capital_share": "n_capitals / word_chars",
    "exclamations_per_word": "n_exclamations / n_words",
}


def _count_of(characters: str) -> Column:
    return F.length(F.regexp_replace("text", f"[^{characters}]+", "")).cast("long")


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over the whole text of every row.

    Words are runs of characters other than space and the control characters 9 to 13. ``word_chars``:
    code points in words; ``n_symbols``: characters of ``SYMBOLS``; ``n_dup_lines``: lines with a word
    that equal an earlier line; ``n_repeat_words``: words inside three-word windows that occur at least
    twice in the text, the first time included (windows are compared by a 64-bit hash). A null text
    counts as empty. Repeated rows and null ids stay; extra columns are ignored.
    """
    d = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    # Arrays that functions below index for each element must be columns by then, not expressions.
    d = settle(d.select("doc_id", "text", F.array_remove(F.split("text", r"[ \x09-\x0D]+"), "").alias("words"), lines.alias("lines")))
    word = F.col("words")
    windows = F.when(F.size("words") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.struct(F.xxhash64(word[i], word[i + 1], word[i + 2]).alias("hash"), i.alias("at"))))
    d = settle(d.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count_of(SYMBOLS).alias("n_symbols"), _count_of("A-Z").alias("n_capitals"), _count_of("!").alias("n_exclamations"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(windows).alias("windows")))
    # Sorted by hash, equal windows are neighbours: pair each window with those beside it.
    nothing = F.array(F.lit(None).cast("struct<hash:bigint,at:int>"))
    beside = F.arrays_zip(F.col("windows").alias("this"), F.concat(nothing, "windows").alias("left"),
                          F.concat(F.slice("windows", 2, F.greatest(F.size("windows"), F.lit(1))), nothing).alias("right"))
    repeated = F.filter(beside, lambda w: (w["this"]["hash"] == w["left"]["hash"]) | (w["this"]["hash"] == w["right"]["hash"]))
    places = F.sort_array(F.transform(repeated, lambda w: w["this"]["at"]))
    # Each repeated window adds the words that the one before it did not reach.
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, at: F.struct((at + 3).alias("end"), (a["n"] + 3 - F.greatest(a["end"] - at, F.lit(0))).alias("n")),
        lambda a: a["n"])
    return d.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("windows")


def too_short_or_repetitive(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Base rule: fewer than ``min_words`` words, or more than ``max_repeat_percent`` % repeated ones."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(f"coalesce(try_divide({MEASURES[self.measure].replace(' / ', ', ')}), 0D)")
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, x: np.ndarray) -> np.ndarray:
        value = x[:, list(MEASURES).index(self.measure)]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Conjunctions that reject a document, in the order they were learned."""

    rules: list[tuple[Condition, ...]]

    def rejected_by(self) -> Column:
        """Number of the first rule that rejects the row, from 1; 0 if none does."""
        number = F.lit(0)
        for i, rule in reversed(list(enumerate(self.rules, 1))):
            number = F.when(reduce(lambda a, b: a & b, (c.column() for c in rule)), i).otherwise(number)
        return number

    def __str__(self) -> str:
        return "\n".join(f"reject if {' and '.join(map(str, r))}" for r in self.rules) or "keep all"


def _best_condition(x: np.ndarray, bad: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold that gains most information on the bad rows it covers."""
    n_bad, n = bad.sum(), len(bad)
    best, found = 0.0, None
    for k, measure in enumerate(MEASURES):
        order = np.argsort(x[:, k], kind="stable")
        value, below = x[order, k], np.cumsum(bad[order])
        cut = np.flatnonzero(value[1:] > value[:-1])
        for above in (True, False):
            p = n_bad - below[cut] if above else below[cut]
            size = n - cut - 1 if above else cut + 1
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(p > 0, p * (np.log2(p / size) - np.log2(n_bad / n)), 0)
            if len(gain) and gain.max() > best + 1e-9:
                i = cut[int(gain.argmax())]
                best, found = float(gain.max()), Condition(measure, above, float(value[i] + value[i + 1]) / 2)
    return best, found


def _covers(rule: tuple[Condition, ...], x: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(x) for c in rule), np.ones(len(x), bool))


def learn_list(x: np.ndarray, bad: np.ndarray, min_precision: float = 0.9, min_share: float = 0.005,
               most_conditions: int = 4) -> DecisionList:
    """Sequential covering over rows of ``MEASURES``. Every third row is held back for pruning. A rule
    must be right in ``min_precision`` of the rows it covers and find ``min_share`` of the bad rows."""
    held = np.arange(len(bad)) % 3 == 2
    left, rules, enough = np.ones(len(bad), bool), [], max(2, min_share * bad.sum())
    while (bad & left & ~held).any():
        rule: tuple[Condition, ...] = ()
        covered = left & ~held
        while len(rule) < most_conditions and (covered & ~bad).any():
            _, condition = _best_condition(x[covered], bad[covered])
            if condition is None:
                break
            rule += (condition,)
            covered &= condition.holds(x)

        def worth(r: tuple[Condition, ...]) -> float:
            hit = _covers(r, x) & left & held
            return (2 * (bad & hit).sum() - hit.sum()) / max(hit.sum(), 1)

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())
        hit = _covers(rule, x) & left
        if not rule or (bad & hit).sum() < max(enough, min_precision * hit.sum()):
            break
        rules.append(rule)
        left &= ~hit
    return DecisionList(rules)


def train(docs: DataFrame, labels: DataFrame, at_most: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
          good_col: str = "quality") -> DecisionList:
    """Learn a list from about ``at_most`` labelled documents (``good_col``: 1 good, 0 bad, null
    unknown) that pass the base rule. Without labelled documents of both kinds the list is empty."""
    known = labels.where(F.col(good_col).isin(0, 1)).select(F.col(id_col).alias("doc_id"), F.col(good_col).alias("good"))
    known = bounded_sample(known.distinct(), "doc_id", at_most)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    stats = text_statistics(texts.join(known.select("doc_id").distinct(), "doc_id", "left_semi")).where(~too_short_or_repetitive())
    measures = [F.expr(f"double(coalesce(try_divide({m.replace(' / ', ', ')}), 0))").alias(name) for name, m in MEASURES.items()]
    rows = stats.join(known, "doc_id").select("good", F.xxhash64("doc_id").alias("order"), *measures).collect()
    rows.sort(key=lambda r: tuple(r)[1:])
    table = np.array([tuple(r)[2:] for r in rows], float).reshape(-1, len(MEASURES))
    return learn_list(table, np.array([r.good == 0 for r in rows], bool))


def apply_rules(docs: DataFrame, rules: DecisionList, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics of every row with ``base_failed``, ``rule`` (the first rule that rejects it, 0 if
    none) and ``kept``: neither the base rule nor a learned one rejects it."""
    stats = text_statistics(docs, id_col, text_col).withColumn("base_failed", too_short_or_repetitive())
    return stats.withColumn("rule", rules.rejected_by()).withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))
