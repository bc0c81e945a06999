"""The whole pipeline on small tables with odd rows. All texts are made up for the tests."""

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
GOOD = "The river rises in the hills and runs past the old mill to the sea . People walk there on warm days and talk of the year".split()


def tables(spark, folder, docs, labels):
    spark.createDataFrame(docs, SCHEMA).coalesce(2).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").coalesce(1).write.parquet(f"{folder}/labels.parquet")


def test_odd_rows(spark, tmp_path):
    dice, docs, labels = random.Random(5), [], []
    for i in range(120):
        good = i % 3 > 0
        text = " ".join(dice.choices(GOOD, k=90)) if good else " ".join(dice.choices(["$$", "##", "buy", "x9", "||"], k=60))
        docs.append((i, text, "en", dice.choice(["a", "a", "b", None]), len(text)))
        labels.append((i, int(good), 0))
    docs += [docs[1], docs[1], (500, docs[1][1], "en", "b", 0), (501, None, None, None, None), (502, "", "en", "a", 0)]
    tables(spark, str(tmp_path), docs, labels)
    first = corpus_pipeline.keep_good_texts(spark, spark.createDataFrame(docs, SCHEMA), str(tmp_path))
    kept = {r.doc_id for r in first.collect()}
    assert first.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert len([i for i in range(120) if (i in kept) == (i % 3 > 0)]) >= 110
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and {r.doc_id for r in packed} <= kept
    assert len({r.doc_id for r in packed} & {1, 500}) == 1  # one of the exact copies
    room = {}
    for r in packed:
        room[r.sequence_id] = room.get(r.sequence_id, 0) + r.length
    assert max(room.values()) <= 2048


def test_empty_table(spark, tmp_path):
    tables(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_are_named_in_order():
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality classifier", "near duplicates", "repeated passages", "source mix", "packing"]
    assert os.environ["TOKENIZER_DIR"]
