"""Held-out accuracy of the rule classifier; reply order of small made-up chats."""

import random

from starforge.llm import quotations, rule_classifier


def test_classifier_learns_and_excludes_held_out_rows(spark):
    dice = random.Random(7)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(dice.choices("abcdefg", k=dice.randrange(2, 9))) for _ in range(dice.randrange(20, 200))]
        good = dice.random() < 0.7
        rows.append((i, " ".join(words) + "." if good else " ".join(w + "***" if dice.random() < 0.5 else w.upper() + "!!" for w in words), 1))
        labels.append((i, int(good)))
    rows += [(1000, None, 1), (1001, "", 1), (None, "some words", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words int")
    known = spark.createDataFrame([*labels, (5, None), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in rule_classifier.score_documents(docs, known).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    checked = [(got[i].predicted, q) for i, q in labels if got[i].held_out]
    assert len(checked) > 80 and sum(p == q for p, q in checked) / len(checked) > 0.97
    kept = rule_classifier.accepted_documents(docs, known)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.predicted}
    alone = rule_classifier.score_documents(docs, known.limit(0)).collect()
    assert {r.score for r in alone} == {0.5}
    assert rule_classifier.score_documents(docs.limit(0), known).count() == 0


def test_replies_follow_what_they_quote(spark):
    # Chat turns made up for this test.
    chat = [
        (1, 0, "user", "How do I sort?\nAnd how fast is it?"),
        (1, 1, "assistant", "> How do I  SORT?\nUse a merge sort."),
        (1, 2, "user", "Unrelated question"),
        (1, 3, "user", "> > How do I sort?\n>Use a merge sort.\nThanks\n\nBye"),
        (1, 4, "assistant", "> never written\nno source"),
        (1, 5, "assistant", ">> How do I sort?\n> > Use a merge sort.\n> Thanks\nWelcome"),
        (2, 0, "user", None),
        (2, 1, "user", "> How do I sort?"),
        (2, 1, "user", "repeated place"),
        (None, None, None, "lost"),
    ]
    messages = spark.createDataFrame([(*m, 3) for m in chat], "conv_id long, turn long, role string, text string, depth int")
    got = {(r.conv_id, r.turn): r for r in quotations.reply_order(messages).where("conv_id = 1").collect()}
    assert [got[1, t].reply_to for t in range(6)] == [None, 0, None, 1, None, 3]
    assert [(got[1, t].thread, got[1, t].depth) for t in range(6)] == [(0, 0), (0, 1), (2, 0), (0, 2), (4, 0), (0, 3)]
    assert got[1, 3].text == "Thanks\n\nBye" and got[1, 1].text == "Use a merge sort."
    assert quotations.reply_order(messages).count() == len(chat)
    deep = quotations.link_quotations(messages).where("turn = 5 and depth = 2").collect()
    assert sorted(r.source_turn for r in deep) == [0, 1]
    assert quotations.reply_order(messages.limit(0)).count() == 0


def test_a_repeated_line_is_quoted_from_its_latest_writer(spark, monkeypatch):
    monkeypatch.setattr(quotations, "PIECE", 4)
    # Chat turns made up for this test.
    texts = ["Shall we?", "Yes.", "Today?", "Yes.", "> Yes.\nGood", "At noon?", "Where?", "Here", "Sure?", "> Yes.\nFine", "Yes.", "> Yes.\nYes."]
    messages = spark.createDataFrame([(1, t, "user", x) for t, x in enumerate(texts)], "conv_id long, turn long, role string, text string")
    got = {r.turn: (r.reply_to, r.thread, r.depth) for r in quotations.reply_order(messages).collect()}
    assert (got[4], got[9], got[11]) == ((3, 3, 1), (3, 3, 1), (10, 10, 1))
