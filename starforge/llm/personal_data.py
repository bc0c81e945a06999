"""Personal data in texts: patterns propose spans, checksums confirm them, context words adjust their score.

Each rule names a kind, a pattern, a check on what it matches, a score and the
words that make the kind likelier nearby. The rules compile into one projection
of built-in expressions: no shuffle, and a text of any length is searched whole.
Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.common import table

THRESHOLD = 0.7
CONTEXT_SCORE = 0.3
CONTEXT_CHARS = 40  # how far before and after a span context words count
_BLOCK = 512  # spans whose positions are added up at a time

SPAN = "struct<start:int,rank:int,kind:string,end:int,score:double>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def digits_between(least: int, most: int) -> Callable[[Column], Column]:
    """Whether the span holds so many digits."""
    return lambda span: F.length(_digits(span)).between(least, most)


def luhn(span: Column) -> Column:
    """Whether the digits pass the Luhn checksum: every second one from the right counts double, minus 9 above 9."""
    def points(digit: Column, i: Column) -> Column:
        worth = digit.cast("int") * (1 + i % 2)
        return worth - F.when(worth > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.split(F.reverse(_digits(span)), ""), points), F.lit(0), lambda a, x: a + x) % 10 == 0


def payment_card(span: Column) -> Column:
    return F.when(digits_between(14, 19)(span), luhn(span)).otherwise(False)


def mod_97(span: Column) -> Column:
    """Whether an account number leaves 1 modulo 97, its first four characters moved to the end and A to Z read as 10 to 35."""
    bare = F.replace(span, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(bare, F.lit(5)), F.left(bare, F.lit(4))), "")

    def take(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.length(bare).between(15, 34) & (F.aggregate(turned, F.lit(0), take) == 1)


def small_parts(span: Column) -> Column:
    """Whether each part between points is at most 255."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return span.rlike(rf"\A{part}(?:\.{part}){{3}}\z")


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    check: Callable[[Column], Column] | None
    score: float
    context: str
    needs: str = ""  # text without this string holds no span of the kind


# A match can begin only where its run of characters does, so long runs are read once: the
# patterns say so by what stands before. Possessive repetition takes no stack.
RULES = (
    Rule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         None, 0.9, "mail|contact|write", "@"),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", small_parts, 0.8, r"\bip\b|address|host|server", "."),
    Rule("card", r"[0-9]++(?:[ -][0-9]++)*+", payment_card, 0.8, "card|visa|credit|karte|carte|tarjeta"),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", digits_between(10, 15), 0.8, "phone|call|tel|mobile", "+"),
    Rule("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         mod_97, 0.7, "iban|account|konto|compte|cuenta"),
    # Digits in this form are often something else: only context words make them a social security number.
    Rule("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         None, 0.5, r"\bssn\b|social security", "-"),
)


def _ends(lengths: Column) -> Column:
    """Running totals of an array of structs (gap, span): where each span ends.

    Totals are added up in blocks, so that an array of n spans is not copied n times.
    """
    size = lambda x: x["gap"] + x["span"]
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, x: a + size(x))

    def run(part: Column, first: Column, step: Callable[[Column], Column]) -> Column:
        nothing = F.struct(first.alias("at"), F.array().cast("array<int>").alias("out"))
        def add(state: Column, x: Column) -> Column:
            at = state["at"] + step(x)
            return F.struct(at.alias("at"), F.concat(state["out"], F.array(at)).alias("out"))
        return F.aggregate(part, nothing, add, lambda state: state["out"])

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int")),
                         lambda b: F.slice(lengths, b * _BLOCK + 1, F.lit(_BLOCK)))
    many = _let(blocks, lambda parts: _let(
        run(parts, F.lit(0), total),
        lambda ends: F.flatten(F.transform(parts, lambda part, i: run(part, ends[i] - total(part), size))),
    ))
    return F.when(F.size(lengths) > _BLOCK, many).otherwise(run(lengths, F.lit(0), size))


def _near(gaps: Column, i: Column, words: str) -> Column:
    """Whether a context word stands shortly before or after span ``i``."""
    around = F.concat(F.right(gaps[i], F.lit(CONTEXT_CHARS)), F.lit("\n"), F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)))
    return around.rlike(f"(?i){words}")


def _found(text: Column, rank: int, rule: Rule) -> Column:
    """Spans of one rule: leftmost matches that do not overlap, checked and scored."""
    none = F.array().cast(f"array<{SPAN}>")

    def scored(matches: Column) -> Column:
        def place(gaps: Column) -> Column:
            lengths = F.transform(matches, lambda m, i: F.struct(F.length(gaps[i]).alias("gap"), F.length(m).alias("span")))

            def span(end: Column, i: Column) -> Column:
                good = rule.check(matches[i]) if rule.check else F.lit(True)
                score = F.when(good, rule.score + F.when(_near(gaps, i, rule.context), CONTEXT_SCORE).otherwise(0.0)).otherwise(0.0)
                return F.struct(
                    (end - F.length(matches[i])).alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"),
                    end.alias("end"), F.least(score, F.lit(1.0)).alias("score"),
                )

            return F.filter(F.transform(_ends(lengths), span), lambda s: s["score"] >= THRESHOLD)

        return F.when(F.size(matches) > 0, _let(F.split(text, rule.pattern, -1), place)).otherwise(none)

    found = _let(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), scored)
    return F.when(F.contains(text, F.lit(rule.needs)), found).otherwise(none) if rule.needs else found


def find_personal_data(docs: DataFrame, rules: tuple[Rule, ...] = RULES, column: str = "personal_data") -> DataFrame:
    """``docs`` with an array of spans (start, rank, kind, end, score), by start and then in the order of the rules.

    A null text counts as empty and has none. Spans of different kinds may
    overlap. All other columns stay; a column of the name ``column`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = _let(text, lambda t: F.array_sort(F.concat(*[_found(t, i, r) for i, r in enumerate(rules)])))
    return docs.withColumn(column, spans)


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


BASE_KINDS = ("email", "ip", "card", "phone")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of spans of each common kind, their digest, and all spans as text."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("personal_data", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[count(k) for k in BASE_KINDS], F.sha2(_listing(base), 256).alias("base_sha256"),
        _listing(F.col("personal_data")).alias("spans"),
    )
