import datetime as dt
import os
import tracemalloc

import numpy as np
import pandas as pd
from textlens.operators import answers, vectors
from textlens.plans import retrieval


def test_nearest_fixture(spark):
    index = spark.createDataFrame(
        [(1, [0.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, [2.0, 0.0]), (5, [3.0, 3.0])],
        "chunk_id long, embedding array<float>",
    )
    questions = spark.createDataFrame([(9, [0.0, 0.0]), (8, [1.0])], "question_id long, embedding array<float>")
    got = [(r.rank, r.chunk_id, r.distance) for r in vectors.nearest_chunks(index, questions, dim=2).orderBy("rank").collect()]
    assert got == [(1, 1, 0.0), (2, 2, 1.0), (3, 3, 1.0), (4, 4, 4.0)]


def test_exact_matches_brute_force_and_approx_recall(spark):
    rng = np.random.default_rng(5)
    chunk_vecs = rng.normal(size=(300, 8)).astype(np.float32)
    q_vecs = rng.normal(size=(40, 8)).astype(np.float32)
    index = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(chunk_vecs)], "chunk_id long, embedding array<float>")
    questions = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(q_vecs)], "question_id long, embedding array<float>")
    d = ((q_vecs[:, None, :].astype(np.float64) - chunk_vecs[None, :, :]) ** 2).sum(axis=2)
    one_cell = vectors.nearest_chunks(index, questions, dim=8).collect()
    many_cells = vectors.nearest_chunks(index, questions, dim=8, cell_questions=7, cell_chunks=50, slice_rows=16).collect()
    for exact in (one_cell, many_cells):
        assert len(exact) == 160
        for q in range(40):
            want = [int(c) for c in np.lexsort((np.arange(300), d[q]))[:4]]
            assert [r.chunk_id for r in sorted((r for r in exact if r.question_id == q), key=lambda r: r.rank)] == want
    approx = vectors.approx_nearest_chunks(index, questions, dim=8).collect()
    hits = sum(1 for r in approx if d[r.question_id][r.chunk_id] <= np.sort(d[r.question_id])[3])
    assert len(approx) == 160 and hits / len(approx) >= 0.9


def test_equal_vectors_tie_to_smaller_chunk_id(spark):
    rows = [(7, [1.0, 1.0]), (3, [1.0, 1.0]), (5, [1.0, 1.0]), (4, [0.0, 0.0]), (1, [9.0, 9.0])]
    index = spark.createDataFrame(rows, "chunk_id long, embedding array<float>")
    questions = spark.createDataFrame([(1, [1.0, 1.0]), (2, [0.0, 0.0])], "question_id long, embedding array<float>")
    for cells in ({}, {"cell_questions": 1, "cell_chunks": 2, "slice_rows": 1}):
        got = vectors.nearest_chunks(index, questions, dim=2, **cells).collect()
        ranked = {(r.question_id, r.rank): r.chunk_id for r in got}
        assert [ranked[(1, i)] for i in range(1, 5)] == [3, 5, 7, 4]
        assert [ranked[(2, i)] for i in range(1, 5)] == [4, 3, 5, 7]


def test_probe_calibration_follows_structure(spark):
    rng = np.random.default_rng(9)
    centers = rng.normal(size=(12, 8)) * 10
    chunk_vecs = (centers[rng.integers(0, 12, 600)] + rng.normal(size=(600, 8)) * 0.1).astype(np.float32)
    q_vecs = (centers[rng.integers(0, 12, 60)] + rng.normal(size=(60, 8)) * 0.1).astype(np.float32)
    index = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(chunk_vecs)], "chunk_id long, embedding array<float>")
    questions = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(q_vecs)], "question_id long, embedding array<float>")
    sample = np.array([r.embedding for r in index.limit(24).collect()])
    probes = vectors.calibrate_probes(index, questions, sample, dim=8)
    # Clustered vectors: the neighbours sit in the nearest few lists.
    assert probes <= 12
    approx = vectors.approx_nearest_chunks(index, questions, dim=8).collect()
    d = ((q_vecs[:, None, :].astype(np.float64) - chunk_vecs[None, :, :]) ** 2).sum(axis=2)
    hits = sum(1 for r in approx if d[r.question_id][r.chunk_id] <= np.sort(d[r.question_id])[3] + 1e-9)
    assert len(approx) == 240 and hits / len(approx) >= 0.9


def test_stored_lists_open_only_probed_files(spark, tmp_path):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(10, 8)) * 10
    groups = np.r_[np.zeros(300, int), rng.integers(1, 10, 300)]  # one group holds half of all vectors
    chunk_vecs = (centers[groups] + rng.normal(size=(600, 8)) * 0.1).astype(np.float32)
    index = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(chunk_vecs)], "chunk_id long, embedding array<float>")
    questions = index.where("chunk_id < 20").withColumnRenamed("chunk_id", "question_id")
    path = str(tmp_path / "lists")
    vectors.build_lists(index, questions, path, dim=8, lists=30)
    # Lists with fewer than k chunks are followed by the next ones.
    few = vectors.search_lists(spark, path, questions, k=400, dim=8, probes=1)
    assert few.groupBy("question_id").count().where("count = 400").count() == 20

    # All questions lie in one group, so the lists farthest from it can't be read and needn't be.
    lists = spark.read.parquet(f"{path}/centroids").collect()
    lists.sort(key=lambda row: -np.linalg.norm(np.array(row.centroid) - centers[0]))
    spoilt = [file for row in lists[:8] for file in (tmp_path / "lists/chunks" / f"list_id={row.list_id}").glob("*.parquet")]
    assert spoilt
    for file in spoilt:
        file.write_bytes(b"no table")
    rows = vectors.search_lists(spark, path, questions, dim=8).collect()
    d = ((chunk_vecs[:20, None, :].astype(np.float64) - chunk_vecs[None]) ** 2).sum(axis=2)
    assert len(rows) == 80 and sum(r.distance <= np.sort(d[r.question_id])[3] + 1e-9 for r in rows) >= 72


def test_stored_lists_of_tiny_indexes(spark, tmp_path):
    rows = [(5, [1.0, 0.0]), (6, None), (7, [1.0])]
    index = spark.createDataFrame(rows, "chunk_id long, embedding array<float>")
    questions = spark.createDataFrame([(1, [0.0, 0.0])], "question_id long, embedding array<float>")
    assert [tuple(r) for r in vectors.approx_nearest_chunks(index, questions, dim=2).collect()] == [(1, 1, 5, 1.0)]
    assert vectors.approx_nearest_chunks(index.where("chunk_id > 5"), questions, dim=2).collect() == []


def test_answers_from_hits_pick_best_sentence_per_chunk(spark):
    chunks = spark.createDataFrame(
        [(1, "Ana builds data pipelines. She enjoys hiking."), (2, "Ana knows Spark and Python well. Pipelines run daily.")],
        "chunk_id long, text string",
    )
    questions = spark.createDataFrame(
        [(10, "Which data pipelines does Ana build?"), (11, "What is the weather?"), (12, "")],
        "question_id long, question string",
    )
    hits = spark.createDataFrame(
        [(10, 1, 1), (10, 2, 2), (11, 1, 2), (12, 1, 1)], "question_id long, rank int, chunk_id long"
    )
    got = {r.question_id: r.answer for r in answers.answers_from_hits(questions, hits, chunks).collect()}
    assert got == {10: "Ana builds data pipelines.", 11: answers.NO_ANSWER, 12: answers.NO_ANSWER}
    # With sentences that end inside their chunk, the prompt-based answerer agrees.
    prompts = answers.build_prompts(questions, hits, chunks)
    assert {r.question_id: r.answer for r in answers.offline_answers(prompts).collect()} == got


def test_nearest_chunks_with_a_large_shared_component(spark):
    """A component of 1e6 in all vectors must not hide which chunks are nearest."""
    rng = np.random.default_rng(4)
    chunk_vecs = np.hstack([np.full((300, 1), 1e6), rng.normal(size=(300, 7))]).astype(np.float32)
    q_vecs = np.hstack([np.full((20, 1), 1e6), rng.normal(size=(20, 7))]).astype(np.float32)
    index = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(chunk_vecs)], "chunk_id long, embedding array<float>")
    questions = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(q_vecs)], "question_id long, embedding array<float>")
    d = ((q_vecs[:, None, :].astype(np.float64) - chunk_vecs[None, :, :]) ** 2).sum(axis=2)
    got = {(r.question_id, r.rank): r.chunk_id for r in vectors.nearest_chunks(index, questions, dim=8).collect()}
    assert got == {(q, rank + 1): int(c) for q in range(20) for rank, c in enumerate(np.argsort(d[q])[:4])}


def test_prompts_hold_the_text_of_retrieved_chunks(spark, data_dir):
    """Every question with a retrieved chunk that has text gets that text as context."""
    from textlens.plans import retrieval
    from textlens.sources.tables import read_table

    root = f"{data_dir}/sf0.001"
    texts = {r.chunk_id: r.text for r in read_table(spark, root, "chunk_texts").collect()}
    hits = {}
    for r in sorted(retrieval.nearest_chunks(spark, root).collect(), key=lambda r: r["rank"]):
        if texts.get(r.chunk_id) is not None:
            hits.setdefault(r.question_id, []).append(texts[r.chunk_id])
    prompts = {r.question_id: r.context for r in retrieval.build_prompts(spark, root).collect()}
    assert prompts and all(context == "\n\n".join(hits.get(q, [])) for q, context in prompts.items())
    assert sum(context != "" for context in prompts.values()) > len(prompts) / 2


def test_answers_found_in_retrieved_chunks(spark):
    day = dt.datetime(2026, 3, 1, 12)
    answers_given = ["One fact. Two\nfacts.", "One fact. Made up.", "Nothing of it.", None, "Not retrieved."]
    pairs = spark.createDataFrame(
        [(1, turn, answer, day) for turn, answer in enumerate(answers_given)],
        "conv_id long, turn long, answer string, sent_at timestamp",
    )
    retrieved = spark.createDataFrame(
        [(1, turn, chunk) for turn in range(4) for chunk in (7, 8, 8, 9)], "conv_id long, turn long, chunk_id long"
    )
    chunks = spark.createDataFrame([(7, "Here: One  fact."), (8, "Two facts."), (9, None)], "chunk_id long, text string")
    (row,) = answers.answer_grounding(pairs, retrieved, chunks).collect()
    assert (row.answered, row.grounded, row.partly, row.share) == (4, 1, 1, 0.25)


def test_cell_memory_is_bounded_when_all_chunks_tie():
    questions = pd.DataFrame({"question_id": range(1500), "embedding": [np.zeros(32, np.float32)] * 1500})
    chunks = pd.DataFrame({"chunk_id": range(5000, 0, -1), "embedding": [np.ones(32, np.float32)] * 5000})
    tracemalloc.start()
    try:
        found = vectors._cell_top_k(4)(questions, chunks)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == 6000 and set(found["chunk_id"]) == {1, 2, 3, 4} and set(found["distance"]) == {32.0}
    assert peak < 150e6


def test_vectors_meet_their_lists_some_at_a_time():
    centroids = np.random.default_rng(3).normal(size=(1_000, 4))
    questions = pd.DataFrame({"question_id": range(300), "embedding": [*np.random.default_rng(4).normal(size=(300, 4))]})
    found = list(vectors._nearest_lists(centroids, "question_id", 900)(iter([questions])))
    assert max(map(len, found)) <= 1 << 16
    assert pd.concat(found).groupby("question_id")["list_id"].nunique().tolist() == [900] * 300
