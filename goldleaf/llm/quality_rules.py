"""Quality rules learned as a decision list.

Sequential covering: a rule is grown by adding the threshold condition that best separates
poor texts from good ones, then pruned on rows it was not grown on, and kept if it is still
precise there.  The texts it covers are set aside and the next rule is learned on the rest.
The result is an ordered list of readable rules that Spark runs as one conditional expression.

All labelled texts count: Spark sums them into a table by range of each feature, whose size
the ranges bound, and rules are learned from those sums.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that mark markup, tables and noise.
SYMBOLS = "#*$%&|<>"
#: Features that rules may test, from the columns of ``measure``.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "shouts_per_word": "n_shouts / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines",
    "words": "n_words",
}
#: Thresholds tried per feature.
THRESHOLDS = 6
#: White space that a line may hold and still be blank.
BLANKS = " \t\r\x0b\x0c"

# Each window of three words as its hash with its place in the low bits, so that sorting
# brings equal windows together.
_WINDOWS = """
    if(n_words < 3, array(), sort_array(transform(sequence(0, int(n_words) - 3), i ->
        shiftleft(shiftright(
            xxhash64(get(__words, i), get(__words, i + 1), get(__words, i + 2)), __bits), __bits) | i)))
"""
# Places of windows whose neighbour in that order is equal, and how many words they cover.
_REPEATED = """
    aggregate(
        array_sort(transform(
            filter(__windows, (w, i) -> shiftright(w, __bits) = shiftright(get(__windows, i - 1), __bits)
                or shiftright(w, __bits) = shiftright(get(__windows, i + 1), __bits)),
            w -> w & (shiftleft(1L, __bits) - 1))),
        struct(0L as covered, -3L as last),
        (found, place) -> struct(found.covered + least(3L, place - found.last) as covered, place as last),
        found -> found.covered)
"""


def _occurrences(text: str, characters: str) -> Column:
    """How often the characters occur, by what is missing once they are removed."""
    left = F.col(text)
    for character in characters:
        left = F.replace(left, F.lit(character), F.lit(""))
    return F.octet_length(text) - F.octet_length(left)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over the whole text: n_words, word_chars, n_symbols, n_shouts
    (exclamation marks), n_dup_lines (lines with a word that repeat an earlier line), and
    n_repeat_words (words in three-word windows that occur more than once).

    A null text counts as empty.  Columns of ``docs`` with these names are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_shouts", "n_dup_lines", "n_repeat_words"]
    kept = [c for c in docs.columns if c not in names or c == text]
    return (
        docs.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(text), F.lit("")).alias("__text"))
        .withColumn("__words", F.array_remove(F.split("__text", r"[\x20\x09-\x0D]+"), ""))
        .withColumn("__lines", F.filter(F.split("__text", "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != ""))
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("__bits", F.length(F.bin("n_words")))
        .withColumn("__windows", F.expr(_WINDOWS))
        .select(
            *[F.col(f"`{c}`") for c in kept if c not in names],
            "n_words",
            F.char_length(F.array_join("__words", "")).cast("long").alias("word_chars"),
            _occurrences("__text", SYMBOLS).cast("long").alias("n_symbols"),
            _occurrences("__text", "!").cast("long").alias("n_shouts"),
            (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
            F.expr(_REPEATED).cast("long").alias("n_repeat_words"),
        )
    )


def _tables(rows: DataFrame, fold: Column) -> tuple[dict[str, list[float]], list[dict]]:
    """Thresholds per feature, and the labelled texts summed by range of each feature."""
    steps = [i / (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)]
    poor = F.col("good") == 0
    # Half of the thresholds come from the poor texts, which are few.
    found = rows.agg(
        *[F.percentile_approx(f, steps[1::2]).alias(f"all_{f}") for f in FEATURES],
        *[F.percentile_approx(F.when(poor, F.col(f)), steps[::2]).alias(f"poor_{f}") for f in FEATURES],
    ).first()
    cuts = {f: sorted({*(found[f"all_{f}"] or []), *(found[f"poor_{f}"] or [])}) for f in FEATURES}
    ranges = [
        sum((F.when(F.col(f) > cut, 1).otherwise(0) for cut in cuts[f]), F.lit(0)).alias(f) for f in FEATURES
    ]
    cells = rows.select(*ranges, poor.cast("int").alias("poor"), fold.alias("fold"))
    counted = cells.groupBy(*FEATURES).agg(
        *[
            F.count_if((F.col("fold") == part) & (F.col("poor") == value)).alias(f"{name}{part}")
            for part in (0, 1)
            for value, name in ((1, "poor"), (0, "good"))
        ]
    )
    return cuts, [row.asDict() for row in counted.collect()]


#: A condition: the feature, whether it must lie above the threshold, and the threshold's place.
Condition = tuple[str, bool, int]


def _holds(cell: dict, condition: Condition) -> bool:
    feature, above, place = condition
    return (cell[feature] > place) == above


def _counts(cells: list[dict], rule: list[Condition], part: int) -> tuple[int, int]:
    """Poor and good texts that a rule covers in one part of the labelled rows."""
    covered = [cell for cell in cells if all(_holds(cell, c) for c in rule)]
    return sum(c[f"poor{part}"] for c in covered), sum(c[f"good{part}"] for c in covered)


def _precision(counts: tuple[int, int]) -> float:
    poor, good = counts
    return (poor + 0.5) / (poor + good + 1)


def _grow(cells: list[dict], conditions: list[Condition], tried: set[Condition]) -> list[Condition]:
    """Add the condition with the highest information gain until no good text is covered.  The
    first one is none of those already ``tried``."""
    rule: list[Condition] = []
    inside = cells
    while True:
        poor, good = _counts(inside, [], 0)
        if not poor or not good:
            return rule
        best, gain = None, 0.0
        for condition in conditions:
            if not rule and condition in tried:
                continue
            counts = _counts(inside, [condition], 0)
            won = counts[0] * (log2(_precision(counts)) - log2(_precision((poor, good))))
            if won > gain + 1e-9:
                best, gain = condition, won
        if best is None:
            return rule
        rule.append(best)
        inside = [cell for cell in inside if _holds(cell, best)]


def _prune(cells: list[dict], rule: list[Condition]) -> list[Condition]:
    """Drop last conditions while the rule is no less precise on the rows kept for pruning."""
    while len(rule) > 1 and _precision(_counts(cells, rule[:-1], 1)) >= _precision(_counts(cells, rule, 1)):
        rule = rule[:-1]
    return rule


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a list of (feature, above, threshold); a text that meets all
    conditions of any rule is poor."""

    rules: tuple[tuple[tuple[str, bool, float], ...], ...]

    def keeps(self) -> Column:
        """Whether a measured text is good, as one conditional expression."""
        verdict = None
        for rule in self.rules:
            met = F.lit(True)
            for feature, above, threshold in rule:
                value = F.expr(FEATURES[feature])
                met = met & (value > threshold if above else value <= threshold)
            verdict = F.when(met, False) if verdict is None else verdict.when(met, False)
        return F.lit(True) if verdict is None else verdict.otherwise(True)

    def __str__(self) -> str:
        lines = [" and ".join(f"{f} {'>' if a else '<='} {t:g}" for f, a, t in rule) for rule in self.rules]
        return "\n".join([*(f"if {line}: poor" for line in lines), "else: good"])


def learn(
    measured: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", precision: float = 0.95
) -> DecisionList:
    """Learn from labelled rows of ``measured``, where ``label`` is 1 for good and 0 for poor.

    A rule must keep ``precision`` on rows that it was not grown on; one that doesn't is dropped,
    and the next best first condition is tried until none is left.  Null labels and keys
    take no part; without poor labels the list is empty and every text good.
    """
    known = labels.select(F.col(key).alias("__key"), F.col(label).alias("good")).where("good is not null")
    rows = measured.join(known, F.col(key) == F.col("__key")).select(
        "good", "__key", *[F.expr(value).cast("double").alias(name) for name, value in FEATURES.items()]
    )
    cuts, cells = _tables(rows, F.when(F.pmod(F.xxhash64("__key"), F.lit(3)) == 0, 1).otherwise(0))
    conditions = [(f, above, place) for f in FEATURES for place in range(len(cuts[f])) for above in (True, False)]
    rules = []
    tried: set[Condition] = set()
    while grown := _grow(cells, conditions, tried):
        tried.add(grown[0])
        rule = _prune(cells, grown)
        # Each rule must be precise both where it was grown and where it was not.
        counts = [_counts(cells, rule, part) for part in (0, 1)]
        if min(poor / max(poor + good, 1) for poor, good in counts) < precision:
            continue
        rules.append(tuple((f, above, cuts[f][place]) for f, above, place in rule))
        cells = [cell for cell in cells if not all(_holds(cell, c) for c in rule)]
    return DecisionList(tuple(rules))
