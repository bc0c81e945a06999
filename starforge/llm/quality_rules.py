"""Text quality rules, compiled from a threshold table into one Spark projection.

Counts come from built-in expressions over the whole text; the rules are ratios
of these counts with a lower and an upper bound. A text fails outright when it
is too short or when most of its words stand in repeated three-word windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import WHITE_SPACE, split_words, table

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in that is for it with as was on are be this by at from or an a "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "le la les et des en un une du que est pour qui dans par sur avec ne pas "
    "el los las y del se por con para una su al lo como"
).split()

#: Ratio, smallest and largest value a good text may have; None: no bound.
THRESHOLDS: Sequence[tuple[str, float | None, float | None]] = (
    ("mean_word_length", 2.0, 15.0),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.02, None),
    ("duplicate_line_ratio", None, 0.3),
)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, the first included.

    Windows are compared by 64-bit hash. Sorting (hash, position) brings equal
    windows together; only texts with a repeated window are sorted.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(order: Column) -> Column:
            def twin(x: Column, k: Column) -> Column:
                same = lambda at: F.coalesce(F.get(order, at)["h"] == x["h"], F.lit(False))
                return same(k - 1) | same(k + 1)

            return F.sort_array(F.transform(F.filter(order, twin), lambda x: x["i"]))

        first = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
        step = lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"))
        count = F.aggregate(_let(placed, starts), first, step, lambda acc: acc["n"])
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), count).otherwise(0)

    return F.when(F.size(words) >= 3, _let(windows, covered)).otherwise(0)


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with the counts that the rules divide; a null text has none."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    bare = lambda w: F.btrim(F.lower(w), F.lit(".,;:!?\"'()"))
    stops = F.array(*map(F.lit, STOP_WORDS))
    split = docs.select("doc_id", text.alias("text"), split_words(text).alias("words"), lines.alias("lines"))
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: F.array_contains(stops, bare(w)))).cast("long").alias("n_stop_words"),
    )


def compile_rules(thresholds: Sequence[tuple[str, float | None, float | None]]) -> Column:
    """One boolean expression that holds when every ratio is within its bounds."""
    verdict = F.lit(True)
    for name, low, high in thresholds:
        verdict = verdict & (F.lit(True) if low is None else F.col(name) >= low)
        verdict = verdict & (F.lit(True) if high is None else F.col(name) <= high)
    return verdict


def apply_rules(docs: DataFrame, thresholds: Sequence[tuple[str, float | None, float | None]] = THRESHOLDS) -> DataFrame:
    """Return per row of ``docs``: doc_id, the counts, base_failed and kept. Null and empty texts fail."""
    counts = text_counts(docs)
    per = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    ratios = counts.select(
        "*",
        per("word_chars", "n_words").alias("mean_word_length"),
        per("n_symbols", "n_words").alias("symbol_ratio"),
        per("n_stop_words", "n_words").alias("stop_word_ratio"),
        per("n_dup_lines", "n_lines").alias("duplicate_line_ratio"),
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"),
    )
    return ratios.withColumn("kept", ~F.col("base_failed") & compile_rules(thresholds))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every text of the documents table."""
    return apply_rules(table(spark, folder, "documents"))
