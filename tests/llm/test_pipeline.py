"""The corpus pipeline over documents made up for the test."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from textlens.llm.queries import read_vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string, row string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Forty good documents, a near copy, a row given twice, one with a made-up key, and odd ones."""
    draw, root = random.Random(2), str(tmp_path_factory.mktemp("corpus"))
    listed = [a + b for a in ("ri", "wa", "sto", "mea", "ga") for b in ("ver", "ter", "ne", "dow", "rden", "ds")]
    texts = {i: " ".join(draw.choices(listed, k=120)) for i in range(40)}
    texts[50] = texts[3] + " last"
    texts[51] = texts[4] + " password=abcd1234efgh " + " ".join(draw.choices(listed, k=120))
    texts |= {60: None, 61: "", 62: "too short", 63: "the same words again " * 50}
    rows = [(i, text, "en", f"s{i % 3}", 1, "fine", "x") for i, text in texts.items()]
    spark.createDataFrame([*rows, rows[7]], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet"
    )
    return root


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, folder)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert made.columns == docs.columns, name
            docs = made
        kept[name] = made.collect()
    good, single, clean, mixed, encoded = kept.values()
    assert sorted(row.doc_id for row in good) == sorted([*range(40), 7, 50, 51])
    assert sorted(row.doc_id for row in single) == [*range(40), 51]
    assert {(row.quality, row.row) for row in single} == {("fine", "x")}
    text = next(row.text for row in clean if row.doc_id == 51)
    assert "[assign]" in text and "abcd1234efgh" not in text
    assert {row.doc_id for row in mixed} <= {row.doc_id for row in clean}
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)
    library = Tokenizer.from_str(read_vocabulary())
    texts = {row.doc_id: row.text for row in mixed}
    assert all(row.ids == library.encode(texts[row.doc_id], add_special_tokens=False).ids for row in encoded)


def test_run_gives_the_same_corpus_again(spark, folder):
    first, second = (sorted(corpus_pipeline.run(spark, folder).collect()) for _ in range(2))
    assert first == second and len(first) >= 41
