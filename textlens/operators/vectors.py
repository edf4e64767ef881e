"""The chunk vector index and nearest-neighbour search over it.

A vector is valid when it is non-null and has exactly ``dim`` elements.
Distances are squared Euclidean, with no normalization and no threshold;
ties go to the smaller chunk id.

Search never forms a chunk x question join and never passes vectors
through the driver. Questions and chunks are hashed into blocks; a block
of questions meets a block of chunks in one co-grouped cell
(``applyInPandas``), where NumPy scores them in bounded slices and keeps a
running top-k per question. Block counts follow from the row counts, so a
cell holds at most about ``CELL_QUESTIONS`` questions and ``CELL_CHUNKS``
chunks whatever the scale; one window over the partial lists (k rows per
question and chunk block) gives the final ranks.

Approximate search uses stored inverted lists: each chunk is written to the
files of its nearest trained centroid, and a search opens only the files of the
lists nearest to its questions and scores those chunks exactly. The
same cells split every list, so a list holding a large share of the index
is spread over many tasks instead of forming one hot group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textlens.functions.bounded import collect_if_small
from textlens.session import run_dir, ship_package

INDEX_DIM = 32
TOP_K = 4
# Rows of each side that one co-grouped cell holds at most (about).
CELL_QUESTIONS = 32_768
CELL_CHUNKS = 131_072
# Questions and chunks of a cell that are scored at once, and pairs measured exactly at once (these bound task memory).
SLICE_QUESTIONS = 256
SLICE_CHUNKS = 2_048
EXACT_PAIRS = 65_536
# Pairs of vectors and lists compared at once. A task may hold one copy of a vector for each of them.
LIST_PAIRS = 1 << 16
# Vectors that train the centroids, for each list. All vectors are stored, whether they train or not.
TRAINING_VECTORS = 64
# Questions whose exact neighbours tune the number of probed lists, and the
# share of those neighbours the chosen probes must reach.
CALIBRATION_QUESTIONS = 256
TARGET_RECALL = 0.95


def vector_status(embedding, dim: int = INDEX_DIM):
    return (
        F.when(embedding.isNull(), F.lit("null"))
        .when(F.size(embedding) != dim, F.lit("wrong_dimension"))
        .otherwise(F.lit("indexed"))
    )


def vector_norm(embedding):
    squares = F.aggregate(embedding, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    return F.sqrt(squares)


def index_vectors(vectors: DataFrame, dim: int = INDEX_DIM) -> DataFrame:
    """``chunk_id, file_id, status, norm`` for every stored vector."""
    status = vector_status(F.col("embedding"), dim)
    return vectors.select(
        "chunk_id",
        "file_id",
        status.alias("status"),
        F.when(status == "indexed", vector_norm(F.col("embedding"))).alias("norm"),
    )


def valid_vectors(vectors: DataFrame, dim: int = INDEX_DIM) -> DataFrame:
    return vectors.filter(vector_status(F.col("embedding"), dim) == "indexed")


def build_index(spark: SparkSession, vectors: DataFrame, path: str, dim: int = INDEX_DIM) -> DataFrame:
    """Write the valid vectors with their metadata as the index table and reload it."""
    valid_vectors(vectors, dim).write.mode("overwrite").parquet(path)
    return load_index(spark, path)


def load_index(spark: SparkSession, path: str) -> DataFrame:
    """The stored index (raises when missing)."""
    return spark.read.parquet(path)


def index_vector_audit(vectors: DataFrame, files: DataFrame, dim: int = INDEX_DIM, tolerance: float = 1e-3) -> DataFrame:
    """Per file: chunks, valid, null, misdimensioned and not-unit vectors, pages, known file."""
    status = vector_status(F.col("embedding"), dim)
    norm = F.when(status == "indexed", vector_norm(F.col("embedding")))
    per_file = vectors.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.count(F.when(status == "indexed", 1)).alias("valid"),
        F.count(F.when(status == "null", 1)).alias("null_vectors"),
        F.count(F.when(status == "wrong_dimension", 1)).alias("wrong_dimension"),
        F.count(F.when(F.abs(norm - 1.0) > tolerance, 1)).alias("not_unit"),
        F.countDistinct("page").alias("pages"),
    )
    known = files.select("file_id").distinct().withColumn("known_file", F.lit(True))
    return per_file.join(known, "file_id", "left").fillna(False, ["known_file"])


def duplicate_chunk_vectors(vectors: DataFrame, dim: int = INDEX_DIM) -> DataFrame:
    """Groups of two or more chunks with element-wise equal valid vectors."""
    return (
        valid_vectors(vectors, dim)
        .groupBy("embedding")
        .agg(
            F.min("chunk_id").alias("first_chunk"),
            F.sort_array(F.collect_list("chunk_id")).alias("chunk_ids"),
            F.countDistinct("file_id").alias("files"),
            F.count(F.lit(1)).alias("n"),
        )
        .filter(F.col("n") >= 2)
        .select("first_chunk", "chunk_ids", "files")
    )


RESULT_SCHEMA = "question_id bigint, rank int, chunk_id bigint, distance double"
_PARTIAL_SCHEMA = "question_id bigint, chunk_id bigint, distance double"


def _keep_k(rows: np.ndarray, ids: np.ndarray, dist: np.ndarray, k: int):
    """The ``k`` smallest (distance, chunk id) entries per row index."""
    order = np.lexsort((ids, dist, rows))
    rows, ids, dist = rows[order], ids[order], dist[order]
    starts = np.r_[0, np.nonzero(np.diff(rows))[0] + 1]
    rank = np.arange(len(rows)) - np.repeat(starts, np.diff(np.r_[starts, len(rows)]))
    keep = rank < k
    return rows[keep], ids[keep], dist[keep]


def _exact_distances(q: np.ndarray, c: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Sums of squared differences of the pairs (q[rows], c[cols]), some pairs at a time."""
    found = np.empty(len(rows))
    for lo in range(0, len(rows), EXACT_PAIRS):
        part = slice(lo, lo + EXACT_PAIRS)
        diff = c[cols[part]] - q[rows[part]]
        found[part] = (diff * diff).sum(axis=1)
    return found


def _cell_top_k(k: int, slice_rows: int = SLICE_CHUNKS):
    """Cell function: partial top-k chunks for every question of the cell.

    Some questions meet some chunks at a time, so memory doesn't grow with the cell's pairs.
    Candidates come from the expanded form |c|^2 + |q|^2 - 2 c.q within a
    rounding margin of each question's k-th value so far, so near ties survive;
    their distances are then recomputed exactly as sums of squared
    differences, and ties go to the smaller chunk id.
    """

    def search(q: np.ndarray, all_c: np.ndarray, all_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        q_sq = (q * q).sum(axis=1)
        best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        worst = np.full(len(q), np.inf)
        for lo in range(0, len(all_ids), slice_rows):
            c, ids = all_c[lo : lo + slice_rows], all_ids[lo : lo + slice_rows]
            c_sq = (c * c).sum(axis=1)
            approx = q @ c.T
            approx *= -2.0
            approx += c_sq
            approx += q_sq[:, None]
            limit = worst
            if len(ids) > k and np.isinf(worst).any():
                limit = np.minimum(worst, np.partition(approx, k - 1, axis=1)[:, k - 1])
            # Rounding errors of the expanded form grow with the squared lengths.
            margin = 8 * (c.shape[1] + 2) * np.finfo(np.float64).eps * (q_sq + c_sq.max())
            r, col = np.nonzero(approx <= (limit + margin)[:, None])
            exact = _exact_distances(q, c, r, col)
            # Later chunks have larger ids, so those as far as the k-th one lose the tie.
            closer = (exact < worst[r]) | np.isinf(worst[r])
            if closer.any():
                new = r[closer], ids[col[closer]], exact[closer]
                best = _keep_k(*map(np.concatenate, zip(best, new)), k)
                held = np.bincount(best[0], minlength=len(q))
                full = held == k
                worst[full] = best[2][np.cumsum(held)[full] - 1]
        return best

    def run(questions: pd.DataFrame, chunks: pd.DataFrame) -> pd.DataFrame:
        if len(questions) == 0 or len(chunks) == 0:
            return pd.DataFrame({"question_id": [], "chunk_id": [], "distance": []})
        q = np.stack(questions["embedding"].to_numpy()).astype(np.float64)
        chunks = chunks.sort_values("chunk_id")
        c = np.stack(chunks["embedding"].to_numpy()).astype(np.float64)
        q_ids, ids = questions["question_id"].to_numpy(), chunks["chunk_id"].to_numpy()
        found = []
        for lo in range(0, len(q), SLICE_QUESTIONS):
            rows, near, distance = search(q[lo : lo + SLICE_QUESTIONS], c, ids)
            found.append((q_ids[lo + rows], near, distance))
        return pd.DataFrame(dict(zip(("question_id", "chunk_id", "distance"), map(np.concatenate, zip(*found)))))

    return run


def _rank(partial: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("question_id").orderBy("distance", "chunk_id")
    return (
        partial.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("question_id", "rank", "chunk_id", "distance")
    )


def _blocks(n, per_block: int):
    return F.greatest(F.lit(1), F.ceil(n / F.lit(per_block))).cast("int")


def _blocked_top_k(
    questions: DataFrame,
    chunks: DataFrame,
    k: int,
    cell_questions: int = CELL_QUESTIONS,
    cell_chunks: int = CELL_CHUNKS,
    slice_rows: int = SLICE_CHUNKS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Partial top-k of ``questions`` (question_id, list_id, embedding) against
    ``chunks`` (chunk_id, list_id, embedding), comparing rows of equal list_id.

    Per list, the question and chunk counts fix how many hash blocks each
    side is cut into; each question row is copied once per chunk block of
    its list and each chunk row once per question block, so every (question,
    chunk) pair of a list meets in exactly one cell. ``sizes`` (list_id, nc)
    gives the chunk counts where they are known.
    """
    q_counts = questions.groupBy("list_id").agg(F.count(F.lit(1)).alias("nq"))
    c_counts = sizes or chunks.groupBy("list_id").agg(F.count(F.lit(1)).alias("nc"))
    plan = q_counts.join(c_counts, "list_id").select(
        "list_id", _blocks(F.col("nq"), cell_questions).alias("qblocks"), _blocks(F.col("nc"), cell_chunks).alias("cblocks")
    )
    plan = F.broadcast(plan)  # one row for each list, about the square root of the chunks
    q_cells = questions.join(plan, "list_id").select(
        "list_id",
        F.pmod(F.xxhash64("question_id"), F.col("qblocks")).cast("int").alias("qb"),
        F.explode(F.sequence(F.lit(0), F.col("cblocks") - 1)).alias("cb"),
        "question_id",
        "embedding",
    )
    c_cells = chunks.join(plan, "list_id").select(
        "list_id",
        F.explode(F.sequence(F.lit(0), F.col("qblocks") - 1)).alias("qb"),
        F.pmod(F.xxhash64("chunk_id"), F.col("cblocks")).cast("int").alias("cb"),
        "chunk_id",
        "embedding",
    )
    keys = ["list_id", "qb", "cb"]
    return (
        q_cells.groupBy(*keys)
        .cogroup(c_cells.groupBy(*keys))
        .applyInPandas(_cell_top_k(k, slice_rows), _PARTIAL_SCHEMA)
    )


def nearest_chunks(
    index: DataFrame,
    questions: DataFrame,
    k: int = TOP_K,
    dim: int = INDEX_DIM,
    cell_questions: int = CELL_QUESTIONS,
    cell_chunks: int = CELL_CHUNKS,
    slice_rows: int = SLICE_CHUNKS,
) -> DataFrame:
    """Exact ``k`` nearest indexed chunks for every question with a valid vector.

    ``index`` holds ``chunk_id, embedding`` (valid vectors); ``questions``
    holds ``question_id, embedding``. Output: ``question_id, rank, chunk_id,
    distance``. The cell sizes only change how the work is cut, never the
    result.
    """
    ship_package(index.sparkSession)
    qs = valid_vectors(questions, dim).select("question_id", F.lit(0).alias("list_id"), "embedding")
    chunks = valid_vectors(index, dim).select("chunk_id", F.lit(0).alias("list_id"), "embedding")
    return _rank(_blocked_top_k(qs, chunks, k, cell_questions, cell_chunks, slice_rows), k)


def _nearest_lists(centroids: np.ndarray, key: str, probes: int, sizes: np.ndarray | None = None, least: int = 0):
    """The ``probes`` nearest lists of every vector, and more where those hold fewer than ``least`` chunks."""
    c_sq = (centroids * centroids).sum(axis=1)
    sizes = np.zeros(len(centroids), np.int64) if sizes is None else sizes
    slice_rows = max(1, LIST_PAIRS // max(1, len(centroids)))

    def run(batches):
        for batch in batches:
            for lo in range(0, len(batch), slice_rows):
                part = batch.iloc[lo : lo + slice_rows]
                vecs = np.stack(part["embedding"].to_numpy()).astype(np.float64)
                order = np.argsort(c_sq - 2.0 * vecs @ centroids.T, axis=1, kind="stable")
                held = np.cumsum(sizes[order], axis=1) - sizes[order]
                row, place = np.nonzero((np.arange(len(centroids)) < probes) | (held < least))
                yield pd.DataFrame(
                    {
                        key: part[key].to_numpy()[row],
                        "list_id": order[row, place].astype(np.int32),
                        "embedding": part["embedding"].to_numpy()[row],
                    }
                )

    return run


def calibrate_probes(
    index: DataFrame,
    questions: DataFrame,
    centroids: np.ndarray,
    k: int = TOP_K,
    dim: int = INDEX_DIM,
    seed: int = 7,
    target_recall: float = TARGET_RECALL,
    sample_size: int = CALIBRATION_QUESTIONS,
) -> int:
    """The fewest probed lists at which the exact ``k`` nearest chunks of a
    seeded sample of questions lie in the probed lists for ``target_recall``
    of them.

    Only the parameter comes from the sample: every question is searched
    afterwards. The sample (at most ``sample_size`` questions) and its exact
    neighbours (at most ``k`` each) are the only vectors collected.
    """
    picked = questions.withColumn("r", F.xxhash64("question_id", F.lit(seed))).orderBy("r", "question_id")
    rows = collect_if_small(picked.limit(sample_size).select("question_id", "embedding"), sample_size)
    if not rows:
        return 1
    sample = index.sparkSession.createDataFrame(rows, "question_id bigint, embedding array<float>")
    hits = nearest_chunks(index, sample, k, dim).join(index.select("chunk_id", "embedding"), "chunk_id")
    found = collect_if_small(hits.select("question_id", "embedding"), sample_size * k)
    if not found:
        return 1
    c64 = centroids.astype(np.float64)
    c_sq = (c64 * c64).sum(axis=1)

    def nearest_order(vecs: np.ndarray) -> np.ndarray:
        d = (vecs * vecs).sum(axis=1)[:, None] + c_sq[None, :] - 2.0 * vecs @ c64.T
        return np.argsort(d, axis=1, kind="stable")

    q_ids = [r.question_id for r in rows]
    q_order = nearest_order(np.array([r.embedding for r in rows], dtype=np.float64))
    where = {qid: i for i, qid in enumerate(q_ids)}
    chunk_lists = nearest_order(np.array([r.embedding for r in found], dtype=np.float64))[:, 0]
    # Position of each true neighbour's list in its question's probe order.
    positions = np.array(
        [int(np.nonzero(q_order[where[r.question_id]] == lst)[0][0]) for r, lst in zip(found, chunk_lists)]
    )
    needed = int(np.ceil(np.quantile(positions, target_recall, method="higher"))) + 1
    return max(1, min(len(centroids), needed))


def _train_centroids(chunks: DataFrame, n: int, lists: int, seed: int) -> np.ndarray:
    """Centres of ``lists`` groups of similar vectors, trained on ``TRAINING_VECTORS`` for each, chosen by a hash."""
    parts = 1 << 30
    share = min(parts, parts * lists * TRAINING_VECTORS // n)
    chosen = chunks.where(F.pmod(F.xxhash64("chunk_id", F.lit(seed)), F.lit(parts)) < share)
    vectors = chosen.select(array_to_vector("embedding").alias("features"))
    return np.array(KMeans(k=lists, initMode="random", maxIter=10, seed=seed).fit(vectors).clusterCenters())


def _listed_chunks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("chunk_id bigint, embedding array<float>, list_id int").parquet(f"{path}/chunks")


def build_lists(
    index: DataFrame,
    questions: DataFrame,
    path: str,
    k: int = TOP_K,
    dim: int = INDEX_DIM,
    lists: int | None = None,
    seed: int = 7,
    target_recall: float = TARGET_RECALL,
) -> None:
    """Store the valid vectors of ``index`` below ``path`` as inverted lists, for ``search_lists``.

    ``path/chunks/list_id=N`` holds the chunks nearest to centroid N. There are ``lists`` of them, by default the
    square root of the number of chunks. ``path/centroids``, written last, holds the centroids, the sizes of the
    lists and how many of them a search must open. That number is tuned on some of ``questions`` (see
    ``calibrate_probes``), so clustered vectors need few and structureless ones as many as the recall requires.
    """
    spark = index.sparkSession
    ship_package(spark)
    chunks = valid_vectors(index, dim).select("chunk_id", "embedding")
    n = chunks.count()
    centroids = _train_centroids(chunks, n, min(n, lists or round(n**0.5)), seed) if n > 1 else np.zeros((n, dim))
    assigned = chunks.mapInPandas(
        _nearest_lists(centroids, "chunk_id", 1), "chunk_id bigint, embedding array<float>, list_id int"
    )
    # Spark splits a large list over several files and writes small lists together.
    assigned.hint("rebalance", "list_id").write.partitionBy("list_id").parquet(f"{path}/chunks")
    sizes = {row.list_id: row["count"] for row in _listed_chunks(spark, path).groupBy("list_id").count().collect()}
    probes = calibrate_probes(chunks, valid_vectors(questions, dim), centroids, k, dim, seed, target_recall) if n else 0
    rows = [(number, centroid.tolist(), sizes.get(number, 0), probes) for number, centroid in enumerate(centroids)]
    spark.createDataFrame(rows, "list_id int, centroid array<double>, nc bigint, probes int").write.parquet(f"{path}/centroids")


def search_lists(
    spark: SparkSession, path: str, questions: DataFrame, k: int = TOP_K, dim: int = INDEX_DIM, probes: int | None = None
) -> DataFrame:
    """Approximate ``k`` nearest chunks of every question with a valid vector, from the lists stored at ``path``.

    Only the files of the nearest lists are read: ``probes`` for each question, by default the number stored
    with the lists, and more where those hold fewer than ``k`` chunks. Distances are exact.
    """
    ship_package(spark)
    lists = spark.read.parquet(f"{path}/centroids").orderBy("list_id").collect()  # the square root of the index, in rows
    if not lists:
        return spark.createDataFrame([], RESULT_SCHEMA)
    centroids, sizes = np.array([row.centroid for row in lists]), np.array([row.nc for row in lists])
    probed = valid_vectors(questions, dim).select("question_id", "embedding").mapInPandas(
        _nearest_lists(centroids, "question_id", probes or lists[0].probes, sizes, k),
        "question_id bigint, list_id int, embedding array<float>",
    )
    opened = [row.list_id for row in probed.select("list_id").distinct().collect()]  # one row for each list at most
    chunks = _listed_chunks(spark, path).where(F.col("list_id").isin(opened))
    filled = spark.createDataFrame([(row.list_id, row.nc) for row in lists if row.nc], "list_id int, nc bigint")
    # A chunk lies in one list, so the partial results hold no chunk twice.
    return _rank(_blocked_top_k(probed, chunks, k, sizes=filled), k)


def approx_nearest_chunks(
    index: DataFrame,
    questions: DataFrame,
    k: int = TOP_K,
    dim: int = INDEX_DIM,
    lists: int | None = None,
    probes: int | None = None,
    seed: int = 7,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Store ``index`` in new inverted lists and search them once (see ``build_lists`` and ``search_lists``)."""
    path = run_dir(index.sparkSession, "inverted_lists")
    build_lists(index, questions, path, k, dim, lists, seed, target_recall)
    return search_lists(index.sparkSession, path, questions, k, dim, probes)
