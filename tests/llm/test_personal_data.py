"""Spans of personal data against plain searches. All data here is made up for the tests."""

import random
import re

from starforge.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    points = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(p - 9 * (p > 9) for p in points) % 10 == 0


def good(kind, span):
    digits = re.sub("[^0-9]", "", span)
    if kind == "ip":
        return all(int(p) <= 255 for p in span.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if good(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def texts():
    dice = random.Random(2)
    parts = ["a.b@c", "@x.y", "x_@d-e.fr.", "é", "🙂", " ", " ", "\n", ".", "-", "1.2.3.4", "256.1.1.1", "00012.3.4.005", "+1 (509) 555-6973",
             "+", "4111 1111 1111 1111", "4111-1111-1111-1111 9", "0", "55", "12345678", "_", "%", "(", "me@here.org", "\n+49 30 1234567 "]
    return ["".join(dice.choices(parts, k=dice.randrange(0, 30))) for _ in range(1500)]


def spans(spark, rows, **options):
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = pd.find_personal_data(docs, **options).orderBy("doc_id").collect()
    return [[(s.kind, s.start, s.end) for s in r.personal_data] for r in got]


def test_equals_plain_search(spark):
    rows = texts()
    got = spans(spark, rows)
    for text, found in zip(rows, got):
        assert [s for s in found if s[0] in PATTERNS] == expected(text), repr(text)


def test_checksums_and_context(spark):
    account = "GB82 WEST 1234 5698 7654 32"
    rows = [f"to {account}.", f"to {account.replace('82', '83')}.", "SSN: 123-45-6789", "part 123-45-6789", None, ""]
    assert spans(spark, rows) == [[("iban", 3, 3 + len(account))], [], [("ssn", 5, 16)], [], [], []]


def test_very_long_text_and_columns_kept(spark):
    text = "é me@here.org " * 3000 + "a" * 300_000 + "7" * 300_000 + " 10.0.0.1"
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x")], "doc_id long, text string, gaps string")
    out = pd.find_personal_data(docs)
    assert out.columns == ["doc_id", "text", "gaps", "personal_data"]
    for row in out.collect():
        assert [(s.kind, s.start, s.end) for s in row.personal_data] == [
            ("email", 14 * i + 2, 14 * i + 13) for i in range(3000)] + [("ip", len(text) - 8, len(text))]


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert "Python" not in pd.find_personal_data(docs)._jdf.queryExecution().toString().replace("ExistingRDD", "")
