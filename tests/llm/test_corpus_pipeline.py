"""The corpus pipeline on invented documents: what goes, what stays, and odd rows."""

import os
import random

import corpus_pipeline
from metermart.llm.common import working_folder

DOCS = "doc_id long, lang string, source string, text string, row string, label int"


def prose(draw, words):
    return " ".join("".join(draw.choice(["ta", "mi", "lor", "en", "su"]) for _ in range(draw.randint(1, 3))) for _ in range(words)) + "."


def test_pipeline_drops_junk_copies_and_leaks_and_keeps_the_rest(spark):
    draw = random.Random(5)
    clean = {i: prose(draw, draw.randint(60, 300)) for i in range(300)}
    junk = {1000 + i: " ".join(w + "$$$" for w in prose(draw, 100).split()) for i in range(100)}
    items = [prose(draw, 40) for _ in range(5)]
    copies = {2000 + i: clean[i].upper() for i in range(20)}
    # Near copies: spaces and one word of many changed, which leaves most shingles as they are.
    near = {3000 + i: clean[i].replace(" ", "  ") for i in range(20, 40)}
    leaks = {4000 + i: f"{prose(draw, 80)} {item} {prose(draw, 30)}" for i, item in enumerate(items)}
    edited = {4100 + i: " ".join(w if n % 6 else "changed" for n, w in enumerate(item.split())) for i, item in enumerate(items)}
    groups = [clean, junk, copies, near, leaks, edited]
    rows = [(i, "xx", "made up", text, "r", 1) for group in groups for i, text in group.items()]
    rows += [(None, "xx", None, prose(draw, 70), None, None), (7, "xx", "b", prose(draw, 70), "r", 1), (5000, None, None, None, None, None)]
    folder = working_folder(spark, "corpus")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    marks = [(i, 1) for i in range(0, 300, 2)] + [(i, 0) for i in range(1000, 1100, 2)]
    spark.createDataFrame(marks, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    result = corpus_pipeline.run(spark, folder).collect()
    left = [r.doc_id for r in result]
    assert all(r.restores_text for r in result)
    assert not set(left) & (set(junk) | set(leaks) | set(edited))
    for i in set(range(20)) - {7}:  # one of each pair of copies stays; 7 stands on two rows
        assert len({i, 2000 + i} & set(left)) == 1 and len({20 + i, 3020 + i} & set(left)) == 1
    assert set(range(40, 300)) <= set(left)
    assert left.count(7) + left.count(2007) == 2 and left.count(None) == 1


def test_stages_accept_no_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
