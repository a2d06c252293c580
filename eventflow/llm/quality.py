"""Quality rules learned as a decision list of threshold conditions.

Documents get a few counts from their whole text.  Sequential covering learns
rules for low quality one by one: a rule grows by the condition with the best gain
on the labelled documents that no earlier rule covers, and is pruned back on
documents held out from growing.  The list becomes one ordered Spark conditional
expression.  Learning sees only statistics per feature and threshold bin.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.scratch import Scratch
from eventflow.llm.words import WORD

#: Features the rules may test, over the counts of ``text_counts``.
FEATURES = {
    "words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines",
}
#: Threshold candidates of a feature lie between quantiles, of all labelled documents and of the
#: low-quality ones, which may be too few to show among all.
BINS = 32
MAX_RULES = 8
MAX_CONDITIONS = 3
#: Share of low-quality documents that a rule needs among those it covers.
MIN_PRECISION = 0.9

_WINDOW_HASH = "xxhash64(h[i], h[i + 1], h[i + 2], h[i + 3], h[i + 4])"
#: Words covered by five-word windows that occur more than once.  Hashes that are
#: all distinct settle most texts; otherwise sorting puts equal windows side by
#: side, and the union of their spans is summed in text order.
_REPEATED_WORDS = f"""
    transform(array(transform(words, w -> xxhash64(w))), h -> if(size(h) < 6, 0,
    transform(array(transform(sequence(0, size(h) - 5), i -> {_WINDOW_HASH})), g ->
    if(size(array_distinct(g)) = size(g), 0,
    transform(array(sort_array(transform(g, (x, i) -> struct(x, i)))), s ->
    aggregate(
        sort_array(transform(filter(s, (p, j) -> p.x = get(s, j - 1).x or p.x = get(s, j + 1).x), p -> p.i)),
        struct(0 as total, -5 as last),
        (a, i) -> struct(a.total + least(5, i - a.last) as total, i as last),
        a -> a.total))[0]))[0]))[0]
"""


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of each whole text that rules are made of.

    ``text_key`` (a hash); ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (any of
    ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier line);
    ``n_repeat_words`` (words in five-word windows found more than once).  A null
    text counts as empty; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    unmarked = F.translate(text, "#*$%&|<>", "")
    return docs.select(
        "doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].alias("dup"),
        (F.length(text) - F.length(unmarked)).alias("symbols"),
    ).select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        F.col("symbols").cast("long").alias("n_symbols"), F.col("dup").cast("long").alias("n_dup_lines"),
        F.expr(_REPEATED_WORDS).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Fixed rules ahead of the learned ones: hardly any words, or mostly repetition."""
    return F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")


def learn_rules(counts: DataFrame, labels: DataFrame, scratch: Scratch) -> list[Rule]:
    """Rules that find ``quality = 0`` among labelled documents the base rules pass.

    Labels without ``doc_id`` or ``quality`` are ignored; without labels of both
    kinds there is nothing to learn and the list is empty.
    """
    labelled = (counts.where(~base_failed())
                .join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
                .select("doc_id", (F.col("quality") == 0).cast("int").alias("low"),
                        *[F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()]))
    labelled = scratch.save(labelled, "labelled")
    cuts = labelled.agg(*[_landmarks(name).alias(name) for name in FEATURES]).first().asDict()
    cuts = {name: _midpoints(found or []) for name, found in cuts.items()}
    grow = F.pmod(F.xxhash64("doc_id"), F.lit(3)) < 2

    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        open_rows = labelled
        for rule in rules:
            open_rows = open_rows.where(~_covers(rule))
        rule = _next_rule(open_rows.where(grow), open_rows.where(~grow), cuts)
        if not rule:
            break
        rules.append(rule)
    return rules


def decision(rules: list[Rule]) -> Column:
    """The decision list over ``text_counts``: number of the first rule that rejects, else null."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        verdict = F.when(F.expr(" and ".join(c.sql() for c in rule)), number).otherwise(verdict)
    return verdict


def _landmarks(name: str) -> Column:
    """Values of a feature that thresholds lie between; null without low-quality documents.

    The smallest value and the smallest above 0 part documents without a trait from those
    that have any of it.
    """
    value = F.col(name)
    return F.array_compact(F.concat(
        F.percentile_approx(value, [k / BINS for k in range(1, BINS)]),
        F.percentile_approx(F.when(F.col("low") == 1, value), [k / BINS for k in range(BINS + 1)]),
        F.array(F.min(value), F.min(F.when(value > 0, value)))))


def _midpoints(quantiles: list[float]) -> list[float]:
    """Thresholds halfway between neighbouring values, away from what was seen on either side."""
    values = sorted(set(quantiles))
    return [(a + b) / 2 for a, b in zip(values, values[1:])]


def _covers(rule: Rule) -> Column:
    """The rule over columns that hold the features themselves."""
    held = F.lit(True)
    for c in rule:
        held &= (F.col(c.feature) > c.threshold) if c.above else (F.col(c.feature) <= c.threshold)
    return held


def _next_rule(grow: DataFrame, held_out: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    """The best rule that is precise on held-out rows; empty if there is none.

    After a rule that is not, the next one starts from another feature or direction.
    """
    failed: set[tuple[str, bool]] = set()
    while grown := _grown(grow, cuts, failed):
        rule, precision = _pruned(grown, held_out)
        if precision >= MIN_PRECISION:
            return rule
        failed.add((grown[0].feature, grown[0].above))
    return ()


def _grown(rows: DataFrame, cuts: dict[str, list[float]], failed: set[tuple[str, bool]]) -> Rule:
    """A rule for low quality whose first condition is none of the ``failed`` kinds."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        best = _best_condition(rows.where(_covers(rule)), cuts, set() if rule else failed)
        if best is None:
            break
        rule += (best,)
    return rule


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]],
                    barred: set[tuple[str, bool]]) -> Condition | None:
    """The condition with the highest information gain times low-quality documents kept."""
    bins = F.array(*[
        F.struct(F.lit(name).alias("feature"), sum(
            ((F.col(name) > cut).cast("int") for cut in cuts[name]), F.lit(0)).alias("bin"))
        for name in FEATURES])
    table = (rows.select("low", F.explode(bins).alias("at")).groupBy("at.feature", "at.bin")
             .agg(F.sum("low").alias("low"), F.count("*").alias("all")).collect())
    best, best_gain = None, 0.0
    for name in FEATURES:
        found = {r["bin"]: (r["low"], r["all"]) for r in table if r["feature"] == name}
        low, every = (sum(x[k] for x in found.values()) for k in (0, 1))
        if not 0 < low < every:
            return None
        below_low = below = 0
        for k, cut in enumerate(cuts[name]):
            below_low, below = (x + y for x, y in zip((below_low, below), found.get(k, (0, 0))))
            for above, p, n in ((False, below_low, below), (True, low - below_low, every - below)):
                gain = p * (math.log2(p / n) - math.log2(low / every)) if p else 0.0
                if gain > best_gain + 1e-9 and (name, above) not in barred:
                    best, best_gain = Condition(name, above, cut), gain
    return best


def _pruned(rule: Rule, rows: DataFrame) -> tuple[Rule, float]:
    """The prefix of the rule that separates best on held-out rows, and its precision there."""
    prefixes = [rule[:k] for k in range(1, len(rule) + 1)]
    counts = rows.agg(*[F.count_if(_covers(p)) for p in prefixes],
                      *[F.count_if(_covers(p) & (F.col("low") == 1)) for p in prefixes]).first()
    covered, low = counts[:len(prefixes)], counts[len(prefixes):]
    worth = [(2 * p - n) / n if n else -1.0 for p, n in zip(low, covered)]
    k = worth.index(max(worth))
    return prefixes[k], low[k] / covered[k] if covered[k] else 0.0


def graded(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict per document: ``base_failed``, ``rule`` (that rejects it) and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality``.
    Every row of ``docs`` gets a row, nulls and repeats included.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    counts = scratch.save(text_counts(docs), "counts")
    rules = learn_rules(counts, labels, scratch)
    return (counts.withColumn("base_failed", base_failed()).withColumn("rule", decision(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``graded`` keeps, with their columns as they are."""
    kept = graded(docs, labels).where("kept").select(F.col("doc_id").alias("kept_id"), "text_key").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]) & (
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == kept["text_key"]), "left_semi")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every document by the base rules and the rules learned from ``labels``."""
    return graded(spark.read.parquet(f"{base_dir}/documents.parquet"),
                  spark.read.parquet(f"{base_dir}/labels.parquet")).drop("text_key")
