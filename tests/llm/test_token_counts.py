"""Word splitting and token counts against the tokenizer library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from starforge.llm import token_counts
from starforge.llm.word_split import cut_long, distinct_words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def texts():
    dice = random.Random(4)
    alphabet = list("  \n\t'''sstrevlmdLAaé漢字12²½#!-_.  ́🙂") + ["'s", "'re", "'ll", " '", "  ", "<|endoftext|>", "ing", "the "]
    out = ["".join(dice.choices(alphabet, k=dice.randrange(1, 60))) for _ in range(3000)]
    return [*out, "", " ", "\n\n", "a" * 500, "-" * 300, "<|endoftext|>", "'s's 's ''s", "漢字" * 100, "The end.   \n  \n", "x" * 63 + "é" * 40]


def test_words_equal_library(library):
    for text in texts()[:1500]:
        if "<|endoftext|>" in text:
            continue
        words, number, ends = distinct_words([text])
        pieces = [text[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)]
        assert [words[i] for i in number] == pieces, repr(text)
        assert ends.tolist() == [len(pieces)]


def test_counts_equal_library(library):
    known = {}
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts()]
    assert token_counts.count_tokens(texts(), PATH, known).tolist() == want
    assert token_counts.count_tokens(texts(), PATH, known).tolist() == want


def test_every_token_is_one_token():
    machine = token_counts.automaton(PATH)
    assert set(machine.count(list(machine.tokens)).tolist()) == {1}


def test_table(spark, library):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "Hello world's end", 0), (2, "é " * 600, 0)], "doc_id long, text string, n_tokens int")
    got = [tuple(r) for r in token_counts.with_token_counts(docs, PATH).collect()]
    n = len(library.encode("é " * 600).ids)
    assert sorted(got, key=str) == sorted([(1, 0, 0, False), (2, 0, 0, False), (None, 17, 4, False), (2, 1800, n, True)], key=str)
    assert token_counts.with_token_counts(docs.limit(0), PATH).count() == 0


def letters(n, swap):
    """The n first letters of the a/b sequence in which each letter tells whether its place has an odd number of one bits."""
    return "".join("ab"[(bin(i).count("1") + swap) % 2] for i in range(n))


def test_words_that_share_a_hash_stay_apart(library):
    pair = [letters(1024, 0), letters(1024, 1)]
    words, number, _ = distinct_words(pair)
    assert [words[i] for i in number] == pair
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in pair]
    assert want[0] != want[1] and token_counts.count_tokens(pair, PATH, {}).tolist() == want


def test_long_texts_are_cut_between_words(library):
    """A text cut at every place that allows it has the ids of the whole text."""
    for text in texts():
        pieces = cut_long(text, 3)
        assert "".join(pieces) == text
        if "<|endoftext|>" not in text:
            ids = [i for p in pieces for i in library.encode(p, add_special_tokens=False).ids]
            assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_very_long_text(spark, library):
    text = "It\'s a long, long story.  And so on... " * 150_000
    docs = spark.createDataFrame([(1, text), (2, "short"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.with_token_counts(docs, PATH).collect()}
    assert got == {1: len(library.encode(text, add_special_tokens=False).ids), 2: len(library.encode("short").ids), 3: 0}
