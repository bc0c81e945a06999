"""Packed sequences: whole documents, no overlap, little padding."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from starforge.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_first_fit_decreasing_equals_plain_version():
    dice = random.Random(8)
    sizes = [dice.randrange(0, 101) for _ in range(400)]
    room, want = [], []
    for doc in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        if sizes[doc]:
            at = next((i for i, r in enumerate(room) if r >= sizes[doc]), len(room))
            room += [100] * (at == len(room))
            want.append((doc, at, 100 - room[at]))
            room[at] -= sizes[doc]
    assert packing.first_fit_decreasing(sizes, 100) == want


def test_every_token_is_packed_once(spark):
    dice = random.Random(9)
    texts = ["".join(dice.choices("abc deé\n'", k=dice.randrange(0, 9000))) for _ in range(60)]
    rows = [*enumerate(texts), (90, None), (91, ""), (92, "same"), (92, "same"), (None, "no id"), (93, "a<|endoftext|> b")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, part int")
    got = packing.pack(docs, PATH, group_bytes=100_000).collect()
    library = Tokenizer.from_file(PATH)
    want = {}
    for i, t in rows:
        want.setdefault(i, []).append([*library.encode(t or "", add_special_tokens=False).ids, 1])
    for i, docs_of in want.items():
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: (r.start, r.sequence_id))
        ids = [np.frombuffer(r.ids, "<u4").tolist() for r in pieces]
        assert [len(x) for x in ids] == [r.length for r in pieces]
        assert sum(ids, []) == (docs_of[0] if len(docs_of) == 1 else sum(docs_of, []))
        assert all(r.doc_tokens == len(docs_of[0]) for r in pieces)
    used = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert used.get(r.sequence_id, 0) == r.offset
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 2048
    assert len(used) <= sum(used.values()) / 2048 + 6
    assert packing.pack(docs.limit(0), PATH).count() == 0
