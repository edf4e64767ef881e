"""Resume retrieval jobs over a folder of tables: each function takes
(spark, root) and returns its result DataFrame.

The stored chunk vectors (``chunk_vectors``) and question vectors
(``question_vectors``) share one 32-dimensional space; the offline hashed
embeddings built here from ``resume_files`` live in their own 64-dimensional
space and are searched only against each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlens import models
from textlens.operators import answers, chat, chunking, embeddings, index_refresh, skills, vectors
from textlens.session import run_dir
from textlens.sources import resumes
from textlens.sources.stages import finished_versions, versions, write_stage
from textlens.sources.tables import read_table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "resume_files")


def scan_resume_files(spark: SparkSession, root: str, pattern: str = "*.pdf") -> DataFrame:
    return resumes.scan_resume_files(_files(spark, root), pattern)


def _matched_files(spark: SparkSession, root: str) -> DataFrame:
    matched = resumes.matching_files(_files(spark, root))
    if matched.select("file_id").isEmpty():
        raise resumes.NoMatchingFiles("no resume file matches")
    return matched


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages of the matched files; files that are not text go to a quarantine table."""
    pages, quarantined = resumes.extract_pages(_matched_files(spark, root))
    write_stage(quarantined, run_dir(spark, "extract_pages"), "quarantine")
    return pages


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return resumes.extract_pages(_matched_files(spark, root))[0]


def resume_top_skills(spark: SparkSession, root: str) -> DataFrame:
    """The five listed skills that each resume mentions most."""
    return skills.top_skills(_pages(spark, root))


def _chunks(spark: SparkSession, root: str) -> DataFrame:
    return chunking.chunk_pages(_pages(spark, root))


def chunk_pages(spark: SparkSession, root: str) -> DataFrame:
    return _chunks(spark, root)


def hash_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return embeddings.hash_embeddings(_chunks(spark, root))


def model_embeddings(spark: SparkSession, root: str, factory=None) -> DataFrame:
    """Chunks and user questions embedded by a supplied model (default: the hashing stand-in).

    Output: ``source`` ('chunk' or 'question'), ``file_id, page, chunk_pos``
    for chunks, ``conv_id, turn`` for questions, and ``embedding``.
    """
    factory = factory or models.hashing_embedder()
    chunk_rows = _chunks(spark, root).select(
        F.lit("chunk").alias("source"), "file_id", "page", "chunk_pos",
        F.lit(None).cast("bigint").alias("conv_id"), F.lit(None).cast("bigint").alias("turn"), "text",
    )
    turns = chat.distinct_turns(read_table(spark, root, "chat_turns"))
    question_rows = turns.filter(F.col("role") == "user").select(
        F.lit("question").alias("source"), F.lit(None).cast("bigint").alias("file_id"),
        F.lit(None).cast("int").alias("page"), F.lit(None).cast("int").alias("chunk_pos"),
        "conv_id", "turn", "text",
    )
    return embeddings.embed_with_model(chunk_rows.unionByName(question_rows), factory).drop("text")


def _stored_index(spark: SparkSession, root: str) -> DataFrame:
    return vectors.valid_vectors(read_table(spark, root, "chunk_vectors"))


def index_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Status of every stored vector; the valid ones are written as the index table."""
    stored = read_table(spark, root, "chunk_vectors")
    vectors.build_index(spark, stored, run_dir(spark, "index_vectors"))
    return vectors.index_vectors(stored)


def index_vector_audit(spark: SparkSession, root: str) -> DataFrame:
    return vectors.index_vector_audit(read_table(spark, root, "chunk_vectors"), _files(spark, root))


def duplicate_chunk_vectors(spark: SparkSession, root: str) -> DataFrame:
    return vectors.duplicate_chunk_vectors(read_table(spark, root, "chunk_vectors"))


def nearest_chunks(spark: SparkSession, root: str) -> DataFrame:
    return vectors.nearest_chunks(_stored_index(spark, root), read_table(spark, root, "question_vectors"))


def approx_nearest_chunks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Approximate nearest chunks of every question, from inverted lists.

    With ``out``, the latest lists stored there are searched; only where there are none yet are they built.
    """
    questions = read_table(spark, root, "question_vectors")
    latest, target = versions(spark, out or run_dir(spark, "approx_nearest_chunks"), done="centroids/_SUCCESS")
    if not latest:
        vectors.build_lists(_stored_index(spark, root), questions, target)
    return vectors.search_lists(spark, latest or target, questions)


def retrieved_file_popularity(spark: SparkSession, root: str) -> DataFrame:
    hits = nearest_chunks(spark, root)
    owners = read_table(spark, root, "chunk_vectors").select("chunk_id", "file_id")
    paths = _files(spark, root).select("file_id", "path")
    return (
        hits.join(owners, "chunk_id")
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count(F.when(F.col("rank") == 1, 1)).alias("first_hits"),
            F.countDistinct("question_id").alias("questions"),
        )
        .join(paths, "file_id", "left")
        .select("file_id", "path", "hits", "first_hits", "questions")
    )


def stale_resume_index(spark: SparkSession, root: str) -> DataFrame:
    """Files changed after their newest usable stored vector was made, which need embedding again."""
    newest = (
        _stored_index(spark, root)
        .join(read_table(spark, root, "chunk_texts").select("chunk_id", "embedded_at"), "chunk_id")
        .groupBy("file_id")
        .agg(F.max("embedded_at").alias("newest_vector_at"), F.count("*").alias("vectors"))
    )
    files = _files(spark, root).select("file_id", "path", "modified_at")
    return files.join(newest, "file_id").where("modified_at > newest_vector_at").select(
        "file_id", "path", "modified_at", "newest_vector_at", "vectors"
    )


def question_retrieval_batch(spark: SparkSession, root: str) -> DataFrame:
    """Top chunks of every pending question that has a stored vector."""
    pending = chat.unanswered_questions(read_table(spark, root, "chat_turns")).select("conv_id", "turn")
    qv = read_table(spark, root, "question_vectors").join(pending, ["conv_id", "turn"], "left_semi")
    hits = vectors.nearest_chunks(_stored_index(spark, root), qv)
    return hits.join(qv.select("question_id", "conv_id", "turn"), "question_id").select(
        "conv_id", "turn", "question_id", "rank", "chunk_id", "distance"
    )


def _prompts(spark: SparkSession, root: str) -> DataFrame:
    turns = chat.distinct_turns(read_table(spark, root, "chat_turns"))
    qv = read_table(spark, root, "question_vectors")
    questions = qv.join(turns.filter(F.col("role") == "user"), ["conv_id", "turn"]).select(
        "question_id", "conv_id", "turn", F.col("text").alias("question")
    )
    hits = vectors.nearest_chunks(_stored_index(spark, root), qv)
    texts = read_table(spark, root, "chunk_texts").where("text is not null").select("chunk_id", "text")
    prompts = answers.build_prompts(questions.select("question_id", "question"), hits, texts)
    return prompts.join(questions.select("question_id", "conv_id", "turn"), "question_id")


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    return _prompts(spark, root)


def offline_answers(spark: SparkSession, root: str) -> DataFrame:
    return answers.offline_answers(_prompts(spark, root))


def generate_answers(spark: SparkSession, root: str, factory=None) -> DataFrame:
    return answers.generate_answers(_prompts(spark, root), factory or models.extractive_chat_model())


def answer_grounding_audit(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of answers whose sentences all occur in the chunks retrieved for their questions."""
    questions = read_table(spark, root, "question_vectors").select("question_id", "conv_id", "turn")
    return answers.answer_grounding(
        chat.answered_pairs(read_table(spark, root, "chat_turns")),
        nearest_chunks(spark, root).join(questions, "question_id"),
        read_table(spark, root, "chunk_texts"),
    )


def resume_index_build(spark: SparkSession, root: str) -> DataFrame:
    """Scan, extract, chunk, embed and persist the resume index in one job."""
    out = run_dir(spark, "resume_index_build")
    pages, quarantined = resumes.extract_pages(_matched_files(spark, root))
    write_stage(quarantined, out, "quarantine")
    chunks = chunking.chunk_pages(pages)
    chunk_ids = F.xxhash64("file_id", "page", "chunk_pos")
    embedded = embeddings.with_hashed_embedding(
        chunks.select(chunk_ids.alias("chunk_id"), "file_id", "page", "chunk_pos", "text")
    )
    return vectors.build_index(spark, embedded, f"{out}/index", dim=embeddings.HASH_DIM)


def refresh_resume_index(spark: SparkSession, root: str, factory=None, out: str | None = None) -> DataFrame:
    """Bring the stored resume index up to date, embedding only new and changed files.

    With ``out``, the index is the latest finished version there, and the refreshed one is written as the
    next; without a version there (or without ``out``), it starts from the stored chunk vectors.
    ``factory`` supplies the embedding model, by default the hashed word counts. Returns the chunks
    of the refreshed index with the action that each of them saw, ``kept`` or ``rebuilt``.
    """
    out = out or run_dir(spark, "refresh_resume_index")
    latest, target = versions(spark, out)
    if latest:
        index = spark.read.parquet(latest)
    else:
        index = _stored_index(spark, root).join(read_table(spark, root, "chunk_texts"), "chunk_id")
    index_refresh.refresh_index(_matched_files(spark, root), index, factory).write.parquet(target)
    return spark.read.parquet(target).select("file_id", "page", "chunk_pos", "text", "action")


def resume_question_answering(spark: SparkSession, root: str, factory=None, rewriter=None, out: str | None = None) -> DataFrame:
    """Answer every pending question against the resume index and append the answers to the conversations.

    Pending questions are condensed with their history (by the chat model
    ``rewriter``, when given), embedded with the same hashed embedding as the
    index and matched to their four nearest chunks. With a supplied chat model
    (``factory``) the hits become prompts and the model answers them; by default
    the offline answerer picks the best sentence of the retrieved chunks.

    Answers are added to a table below ``out`` (by default a new folder), each under the turn of its question.
    Those of earlier runs count as part of the conversations (see ``chat.with_answers``), and the
    questions they answer aren't answered again. Returns the answers of this run: ``conv_id, answers_turn,
    role, text, sent_at``.
    """
    out = out or run_dir(spark, "resume_question_answering")
    earlier, target = finished_versions(spark, out), versions(spark, out)[1]
    index = resume_index_build(spark, root)
    turns = read_table(spark, root, "chat_turns")
    pending = chat.unanswered_questions(turns).select("conv_id", "turn")
    if earlier:
        appended = spark.read.parquet(*earlier)
    else:
        appended = spark.createDataFrame([], "conv_id long, answers_turn long, text string, sent_at timestamp")
    done = appended.select("conv_id", F.col("answers_turn").alias("turn"))
    pending = pending.join(done, ["conv_id", "turn"], "left_anti")
    talk = chat.with_answers(turns, appended)
    condensed = chat.model_condensed_questions(talk, rewriter) if rewriter else chat.condense_questions(talk)
    # Questions stand at even turns of the talk.
    condensed = condensed.withColumn("turn", F.shiftright("turn", 1))
    questions = condensed.join(pending, ["conv_id", "turn"], "left_semi").select(
        F.xxhash64("conv_id", "turn").alias("question_id"), "conv_id", "turn",
        F.coalesce("standalone", "question").alias("question"),
    )
    qvec = embeddings.with_hashed_embedding(questions.select("question_id", F.col("question").alias("text"))).select(
        "question_id", "embedding"
    )
    hits = vectors.nearest_chunks(index, qvec, dim=embeddings.HASH_DIM)
    asked = questions.select("question_id", "question")
    if factory is not None:
        prompts = answers.build_prompts(asked, hits, index.select("chunk_id", "text"))
        replies = answers.generate_answers(prompts, factory).select("question_id", "answer")
    else:
        replies = answers.answers_from_hits(asked, hits, index.select("chunk_id", "text"))
    answered = replies.join(questions.select("question_id", "conv_id", "turn"), "question_id")
    answered.select(
        "conv_id",
        F.col("turn").alias("answers_turn"),
        F.lit("assistant").alias("role"),
        F.col("answer").alias("text"),
        F.current_timestamp().alias("sent_at"),
    ).write.parquet(target)
    return spark.read.parquet(target)
