"""Chat turns: memory, question/answer pairs, pending questions, sessions.

Turns arrive more than once (redelivered exact copies) and out of order;
every operator here first keeps one row per (conv_id, turn), and orders by
turn number, never by arrival.

Order-dependent steps (next turn, previous user question, session starts)
use ``scan_in_order``, which range-partitions on (conversation, order), so a
conversation holding a large share of all turns is spread over many tasks
instead of forming one window partition. Histories join each turn with its
conversation's memory array (see ``histories``) instead of a growing window.
Steps that need only the latest messages never build them (see ``recent_messages``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textlens.functions.text import NON_WS, utc_date
from textlens.models import REWRITE_PROMPT
from textlens.operators.answers import generate_answers
from textlens.operators.ordered import scan_in_order
from textlens.operators.tokens import is_stop_word, token_array

MEMORY_ROLES = ("user", "assistant")
SESSION_GAP_SECONDS = 30 * 60


def distinct_turns(turns: DataFrame) -> DataFrame:
    """One row per (conv_id, turn); copies of a turn are equal in all columns."""
    return turns.dropDuplicates(["conv_id", "turn"])


def with_answers(turns: DataFrame, answers: DataFrame) -> DataFrame:
    """Distinct messages, and between them the answers given outside the chat, each right after its question.

    ``answers`` has ``conv_id, answers_turn, text``. Messages get even turn numbers, twice their own, and
    answers odd ones, so a message that arrives after an answer never takes its place.
    """
    columns = ["conv_id", "turn", "role", "text", "sent_at"]
    return (
        distinct_turns(turns)
        .select(columns)
        .withColumn("turn", 2 * F.col("turn"))
        .unionByName(
            answers.select(
                "conv_id", (2 * F.col("answers_turn") + 1).alias("turn"), F.lit("assistant").alias("role"), "text", "sent_at"
            )
        )
    )


def histories(turns: DataFrame) -> DataFrame:
    """The rows (one per conv_id and turn; ``text`` dropped) plus ``history``.

    Each conversation's memory (user and assistant texts by turn) is built
    once, as one sorted array, and joined back to the conversation's turns;
    each turn keeps the entries before it. Building the array is linear in
    the conversation. The quadratic part, each row repeating the earlier
    texts, is produced row by row after the join. With adaptive execution's
    skew handling, a conversation holding a large share of the turns is
    split over several join tasks.
    """
    entries = F.sort_array(F.collect_list(F.struct("turn", F.struct(F.col("text").alias("t")).alias("m"))))
    memory = (
        turns.filter(F.col("role").isin(*MEMORY_ROLES))
        .groupBy("conv_id")
        .agg(entries.alias("e"))
        .select("conv_id", F.col("e")["turn"].alias("memory_turns"), F.col("e")["m"]["t"].alias("memory_texts"))
    )
    # Entries before a memory turn: its own position in the sorted turn array
    # (a native scan); other turns, which are few, count the smaller turns.
    own = F.array_position("memory_turns", F.col("turn")) - 1
    smaller = F.size(F.filter("memory_turns", lambda x: x < F.col("turn")))
    before = F.when(F.col("memory_turns").isNull(), F.lit(0)).when(
        F.col("role").isin(*MEMORY_ROLES), own
    ).otherwise(smaller)
    rows = turns.drop("text")
    history = F.coalesce(F.slice("memory_texts", 1, before.cast("int")), F.array().cast("array<string>"))
    return rows.join(memory, "conv_id", "left").select(*rows.columns, history.alias("history"))


def chat_history(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, history``: earlier user and assistant texts in turn order.

    System turns get a row but never enter history; null texts enter as
    null (each text is wrapped in a struct so that ``collect_list`` keeps it).
    """
    return histories(distinct_turns(turns)).select("conv_id", "turn", "role", "history")


def with_next_turn(turns: DataFrame) -> DataFrame:
    """Distinct turns plus the role, turn, text and send time of the next turn
    (``next_role``, ``next_turn``, ``next_text``, ``next_sent_at``)."""
    return scan_in_order(distinct_turns(turns), "conv_id", ["turn"], lead=("role", "turn", "text", "sent_at"))


def _seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def answered_pairs(turns: DataFrame) -> DataFrame:
    """User turns whose next turn is an assistant turn, with the answer and latency."""
    return (
        with_next_turn(turns)
        .filter((F.col("role") == "user") & (F.col("next_role") == "assistant"))
        .select(
            "conv_id",
            "turn",
            F.col("text").alias("question"),
            F.col("next_turn").alias("answer_turn"),
            F.col("next_text").alias("answer"),
            _seconds_between(F.col("sent_at"), F.col("next_sent_at")).alias("latency_s"),
            "sent_at",
        )
    )


def unanswered_questions(turns: DataFrame) -> DataFrame:
    """User turns with text whose next turn is missing or not an assistant turn."""
    return (
        with_next_turn(turns)
        .filter(
            (F.col("role") == "user")
            & F.col("text").rlike(NON_WS)
            & (F.col("next_role").isNull() | (F.col("next_role") != "assistant"))
        )
        .select("conv_id", "turn", F.col("text").alias("question"), "sent_at")
    )


def condense_questions(turns: DataFrame) -> DataFrame:
    """Offline question rewriter: prefix a follow-up with the previous user question."""
    rows = distinct_turns(turns).select("conv_id", "turn", "role", "text", (F.col("role") == "user").alias("is_user"))
    scanned = scan_in_order(rows, "conv_id", ["turn"], carry=("is_user", "text", "prev_question"))
    return scanned.filter(F.col("role") == "user").select(
        "conv_id",
        "turn",
        F.col("text").alias("question"),
        F.when(~F.col("prev_question_found"), F.col("text"))
        .otherwise(F.concat(F.col("prev_question"), F.lit(" "), F.col("text")))
        .alias("standalone"),
    )


def recent_messages(turns: DataFrame, messages: int) -> DataFrame:
    """``conv_id, turn, role, text`` of distinct user and assistant turns plus ``earlier``: up to ``messages`` texts before each.

    The turns are numbered within their conversation and cut into blocks of ``messages``. What comes
    before a turn lies in its own block and the one before, so the work grows with the turns
    and no task needs a whole conversation. Turns without a number are the earliest ones and get no row.
    """
    talk = turns.filter(F.col("role").isin(*MEMORY_ROLES) & F.col("conv_id").isNotNull())
    placed = scan_in_order(talk.select("conv_id", "turn", "role", "text"), "conv_id", ["turn"], number="place")
    placed = placed.withColumn("block", F.floor(F.col("place") / max(messages, 1)))
    near = (
        placed.select("conv_id", F.explode(F.array("block", F.col("block") + 1)).alias("block"), "place", "text")
        .groupBy("conv_id", "block")
        .agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("near"))
    )
    before = F.filter("near", lambda m: (m["place"] < F.col("place")) & (m["place"] >= F.col("place") - messages))
    return placed.where("turn is not null").join(near, ["conv_id", "block"]).select(
        "conv_id", "turn", "role", "text", before["text"].alias("earlier")
    )


def model_condensed_questions(turns: DataFrame, factory, messages: int = 20) -> DataFrame:
    """Questions rewritten by a supplied chat model so that they stand alone.

    The prompt holds the question and up to ``messages`` user and assistant
    messages before it, a length that chat models can read. Questions without
    earlier messages stay as they are and never reach the model. Output:
    ``conv_id, turn, question, standalone``; null and blank questions give no row.
    """
    asked = recent_messages(distinct_turns(turns), messages).filter((F.col("role") == "user") & F.col("text").rlike(NON_WS))
    joined = asked.select("conv_id", "turn", F.col("text").alias("question"), F.array_join("earlier", "\n").alias("earlier"))
    follow_up = F.coalesce(F.col("earlier").rlike(NON_WS), F.lit(False))
    prompt = F.format_string(REWRITE_PROMPT, F.col("earlier"), F.col("question"))
    rewritten = generate_answers(joined.where(follow_up).withColumn("prompt", prompt), factory)
    return rewritten.select("conv_id", "turn", "question", F.col("answer").alias("standalone")).unionByName(
        joined.where(~follow_up).select("conv_id", "turn", "question", F.col("question").alias("standalone"))
    )


def conversation_sessions(turns: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each conversation split at silences of ``gap_seconds`` or more."""
    order = ["sent_at", "turn"]
    rows = distinct_turns(turns).select("conv_id", "turn", "role", "sent_at")
    with_prev = scan_in_order(rows, "conv_id", order, lag=("sent_at",))
    gap = _seconds_between(F.col("prev_sent_at"), F.col("sent_at"))
    starts = with_prev.select(
        "conv_id", "turn", "role", "sent_at", (F.col("prev_sent_at").isNull() | (gap >= gap_seconds)).alias("is_start")
    )
    # Each turn belongs to the session opened by the latest start at or before it.
    opened = scan_in_order(starts, "conv_id", order, carry=("is_start", "sent_at", "open_start"))
    session_start = F.when(F.col("is_start"), F.col("sent_at")).otherwise(F.col("open_start"))
    return opened.groupBy("conv_id", session_start.alias("session_start")).agg(
        F.max("sent_at").alias("session_end"),
        F.count(F.lit(1)).alias("turns"),
        F.count(F.when(F.col("role") == "user", 1)).alias("user_turns"),
        F.min("turn").alias("first_turn"),
    )


def conversation_stats(turns: DataFrame, late_seconds: int = 60) -> DataFrame:
    """Per conversation: turns by role, redeliveries, late arrivals, span, open."""
    per_turn = turns.groupBy("conv_id", "turn").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("role").alias("role"),
        F.min("sent_at").alias("sent_at"),
        F.min("received_at").alias("received_at"),
    )
    late = F.col("received_at") > F.col("sent_at") + F.expr(f"INTERVAL {late_seconds} SECONDS")
    return per_turn.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("turns"),
        F.count(F.when(F.col("role") == "user", 1)).alias("user_turns"),
        F.count(F.when(F.col("role") == "assistant", 1)).alias("assistant_turns"),
        F.count(F.when(F.col("role") == "system", 1)).alias("system_turns"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
        F.count(F.when(late, 1)).alias("late"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
        (F.max(F.struct("turn", "role"))["role"] == "user").alias("open"),
    )


def response_latency_percentiles(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of the question: pairs, approximate median and 95th percentile latency.

    ``percentile_approx`` keeps a bounded sketch per day, so a busy day costs
    no more memory than a quiet one; its rank error is 1/``accuracy``.
    """
    return (
        pairs.withColumn("day", utc_date(F.col("sent_at")))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.percentile_approx("latency_s", [0.5, 0.95], accuracy).alias("p"),
        )
        .select("day", "pairs", F.col("p")[0].alias("p50_s"), F.col("p")[1].alias("p95_s"))
    )


def question_word_trends(turns: DataFrame, k: int = 10) -> DataFrame:
    """Most used content words of user questions per UTC day of sending."""
    questions = distinct_turns(turns).filter((F.col("role") == "user") & F.col("text").isNotNull())
    words = questions.select(
        "conv_id",
        "turn",
        utc_date(F.col("sent_at")).alias("day"),
        F.explode(token_array(F.col("text"))).alias("word"),
    ).filter(~is_stop_word(F.col("word")))
    per_word = words.groupBy("day", "word").agg(
        F.count(F.lit(1)).alias("uses"),
        F.count_distinct("conv_id", "turn").alias("questions"),
    )
    w = Window.partitionBy("day").orderBy(F.col("uses").desc(), F.col("word").asc())
    return (
        per_word.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("day", "rank", "word", "uses", "questions")
    )
