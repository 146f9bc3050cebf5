"""Quality rules: a learned decision list over document statistics.

Sequential covering learns one rule at a time from labelled documents.  A rule is
a conjunction of thresholds that marks bad documents.  It grows on two thirds of
the labels by the condition of most information gain, and is pruned on the other
third.  The rows it covers are then set aside and the next rule is learned.  The
list comes out as one ordered conditional expression that Spark compiles.

All statistics and verdicts are column expressions.  Learning needs the counts
of good and bad labels by binned statistics, a table no longer than the sample.
"""

from __future__ import annotations

from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.llm.graph import stored
from thermolake.session import run_dir

#: Labelled documents that rules are learned from, at most.
TRAINING_ROWS = 20_000
#: Thresholds tried for each statistic.
CUTS = 12
RULES, CONDITIONS = 8, 3

_SPACE = r"[\x20\x09-\x0D]"
#: What rules may look at, from the counts of ``statistics``.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols": "100 * n_symbols / greatest(word_chars, 1)",
    "repeated": "100 * n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "100 * n_dup_lines / greatest(n_lines, 1)",
    "capitals": "100 * n_capitals / greatest(word_chars, 1)",
    "digits": "100 * n_digits / greatest(word_chars, 1)",
}


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column, n: int = 5) -> Column:
    """Words that lie in an ``n``-word window found twice or more in ``words``."""
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # Equal windows stand side by side.
        twice = _let(ordered, lambda s: F.filter(s, lambda x, i: F.coalesce(
            (i > 0) & (F.get(s, i - 1)["h"] == x["h"]), F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))))
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        start = F.struct(F.lit(-n).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda done, i: F.struct(i.alias("last"), (done["n"] + F.least(F.lit(n), i - done["last"])).alias("n")))["n"]

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - n), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(n))))
    count = _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) > n, count).otherwise(0)


def statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text, as longs beside ``doc_id``; null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    without = lambda pattern: F.length(text) - F.length(F.translate(text, pattern, ""))
    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).alias("n_words"), repeated_words(words).alias("n_repeat_words"))
    lines = _let(F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
                 lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    counts = docs.select(
        "doc_id", _let(F.filter(F.split(text, _SPACE + "+", -1), lambda w: w != ""), of_words).alias("w"), lines.alias("l"),
        (F.length(text) - without(" \t\n\x0b\f\r")).alias("word_chars"), without("#*$%&|<>").alias("n_symbols"),
        without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"), without("0123456789").alias("n_digits"))
    names = ("w.n_words", "word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines", "n_capitals", "n_digits")
    return counts.select("doc_id", *(F.col(n).cast("long").alias(n.split(".")[-1]) for n in names))


class Condition(NamedTuple):
    feature: str
    above: bool
    cut: float

    def holds(self, row: dict[str, float]) -> bool:
        return (row[self.feature] > self.cut) == self.above

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.cut if self.above else value <= self.cut


Rule = tuple[Condition, ...]


def _covered(rows: list, rule: Rule) -> tuple[int, int]:
    """Bad and good rows under a rule."""
    own = [r for r in rows if all(c.holds(r[0]) for c in rule)]
    return sum(r[1] for r in own), sum(r[2] for r in own)


def _grow(rows: list, conditions: list[Condition]) -> Rule:
    rule: Rule = ()
    while len(rule) < CONDITIONS:
        bad, good = _covered(rows, rule)
        if not bad or not good:
            break
        inside, best = [r for r in rows if all(c.holds(r[0]) for c in rule)], (0.0, None)
        for c in conditions:
            b, g = _covered(inside, (c,))
            gain = b * (log2(b / (b + g)) - log2(bad / (bad + good))) if b else 0.0
            best = max(best, (gain, c), key=lambda x: x[0])
        if best[1] is None:
            break
        rule += (best[1],)
    return rule


def learn(stats: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules that mark bad documents, from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most TRAINING_ROWS labels are used, chosen by a hash of doc_id.  Null labels
    are passed over.  Without labels of both kinds there is no rule.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    rows = stats.join(F.broadcast(chosen), "doc_id").select(
        *(F.expr(e).cast("double").alias(f) for f, e in FEATURES.items()), "quality", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).alias("prune"))
    rows = stored(rows, f"{run_dir(stats.sparkSession, 'quality_rules')}/labelled")
    points = [k / (CUTS + 1) for k in range(1, CUTS + 1)]
    cuts = rows.agg(*(F.percentile_approx(f, points, 1000).alias(f) for f in FEATURES)).first()
    if cuts[0] is None:
        return []
    cuts = {f: sorted(set(cuts[f])) for f in FEATURES}
    # The bin of a value is the number of cuts below it.
    below = lambda f: sum((F.when(F.col(f) > c, 1).otherwise(0) for c in cuts[f]), F.lit(0))
    binned = rows.groupBy(*(below(f).alias(f) for f in FEATURES), "prune").agg(
        F.count_if(F.col("quality") == 0).alias("bad"), F.count_if(F.col("quality") == 1).alias("good")).collect()
    table = [({f: r[f] for f in FEATURES}, r["bad"], r["good"], r["prune"]) for r in binned]
    table.sort(key=lambda r: (tuple(r[0].values()), r[3]))
    conditions = [Condition(f, above, i) for f in FEATURES for i in range(len(cuts[f])) for above in (True, False)]
    rules = []
    while len(rules) < RULES:
        grow, prune = ([r for r in table if r[3] is part] for part in (False, True))
        if not sum(r[1] for r in grow) or not (rule := _grow(grow, conditions)):
            break
        worth = lambda x: (lambda b, g: ((b - g) / (b + g) if b + g else -1.0, b))(*_covered(prune, x))
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth)
        if worth(rule)[0] <= 0:
            break
        rules.append(rule)
        table = [r for r in table if not all(c.holds(r[0]) for c in rule)]
    # Conditions on bins become thresholds on values.
    return [tuple(c._replace(cut=float(cuts[c.feature][int(c.cut)])) for c in rule) for rule in rules]


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that marks a document as bad, from 1; 0 if none does."""
    out = None
    for i, rule in enumerate(rules, 1):
        holds = rule[0].column()
        for c in rule[1:]:
            holds = holds & c.column()
        out = F.when(holds, i) if out is None else out.when(holds, i)
    return F.lit(0) if out is None else out.otherwise(0)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of each document, and ``rule``, the rule that rejects it (0: none).

    Repeated rows and rows without doc_id are judged like any other.
    """
    stats = stored(statistics(docs), f"{run_dir(docs.sparkSession, 'quality_rules')}/statistics")
    return stats.withColumn("rule", verdict(learn(stats, labels)))
