import datetime as dt

from textlens.operators import chat

T0 = dt.datetime(2026, 1, 1, 9, 0, 0)
SCHEMA = "conv_id long, turn long, role string, text string, sent_at timestamp, received_at timestamp"


def _turns(spark, rows):
    data = [(c, t, r, x, T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m, seconds=s)) for c, t, r, x, m, s in rows]
    return spark.createDataFrame(data, SCHEMA)


ROWS = [
    (1, 0, "system", "be brief", 0, 1),
    (1, 1, "user", "q1", 1, 1),
    (1, 2, "assistant", "a1", 2, 1),
    (1, 2, "assistant", "a1", 2, 1),  # redelivered copy
    (1, 5, "user", "q2", 50, 200),  # late arrival, after a silence
    (2, 0, "user", None, 0, 1),
    (2, 3, "user", "  ", 1, 1),
]


def test_history(spark):
    got = {(r.conv_id, r.turn): r.history for r in chat.chat_history(_turns(spark, ROWS)).collect()}
    assert got[(1, 0)] == [] and got[(1, 1)] == [] and got[(1, 2)] == ["q1"] and got[(1, 5)] == ["q1", "a1"]
    assert got[(2, 3)] == [None]


def test_pairs_pending_condensed(spark):
    turns = _turns(spark, ROWS)
    pairs = [(r.conv_id, r.turn, r.answer_turn, r.latency_s) for r in chat.answered_pairs(turns).collect()]
    assert pairs == [(1, 1, 2, 60.0)]
    pending = sorted((r.conv_id, r.turn) for r in chat.unanswered_questions(turns).collect())
    assert pending == [(1, 5)]
    condensed = {(r.conv_id, r.turn): r.standalone for r in chat.condense_questions(turns).collect()}
    assert condensed == {(1, 1): "q1", (1, 5): "q1 q2", (2, 0): None, (2, 3): None}


def test_sessions_and_stats(spark):
    turns = _turns(spark, ROWS)
    sessions = sorted((r.conv_id, r.turns, r.user_turns, r.first_turn) for r in chat.conversation_sessions(turns).collect())
    assert sessions == [(1, 1, 1, 5), (1, 3, 1, 0), (2, 2, 2, 0)]
    stats = {r.conv_id: r for r in chat.conversation_stats(turns).collect()}
    assert (stats[1].turns, stats[1].redelivered, stats[1].late, stats[1].open) == (4, 1, 1, True)
    assert (stats[1].system_turns, stats[1].user_turns, stats[1].assistant_turns) == (1, 2, 1)


def test_chat_model_sees_recent_messages(spark):
    rows = [(1, t, "assistant" if t % 2 else "user", f"m{t}", t, 0) for t in range(5)]
    turns = _turns(spark, [*rows, (2, 0, "system", "s", 0, 0), (2, 1, "user", "alone", 1, 0), (2, 2, "user", None, 2, 0)])

    def echo():
        return lambda prompts: ["|".join(prompt.splitlines()[1:-2]) for prompt in prompts]

    got = chat.model_condensed_questions(turns, echo, messages=3).collect()
    assert {(row.question, row.standalone) for row in got} == {
        ("m0", "m0"), ("m2", "m0|m1"), ("m4", "m1|m2|m3"), ("alone", "alone"),
    }


def test_recent_messages_across_blocks(spark):
    rows = [(1, t, ("user", "assistant", "system")[t % 3], None if t == 4 else f"m{t}", t, 0) for t in range(0, 60, 2)]
    turns = _turns(spark, [*rows, (2, 7, "user", "alone", 0, 0)])
    talk = [(t, text) for _, t, role, text, *_ in rows if role != "system"]
    for most in (0, 1, 3, 50):
        got = {(r.conv_id, r.turn): r.earlier for r in chat.recent_messages(turns, most).collect()}
        want = {(1, t): [text for _, text in talk[max(0, at - most) : at]] for at, (t, _) in enumerate(talk)}
        assert got == want | {(2, 7): []}


def test_a_message_after_an_answer_keeps_both(spark):
    sent = dt.datetime(2026, 1, 1)
    turns = [(1, 0, "user", "Who sails?", sent), (1, 1, "user", "And where?", sent), (1, 1, "user", "And where?", sent)]
    turns = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, sent_at timestamp")
    answers = spark.createDataFrame([(1, 0, "Ann.", sent)], "conv_id long, answers_turn long, text string, sent_at timestamp")
    talk = chat.with_answers(turns, answers)
    assert [row.text for row in talk.orderBy("turn").collect()] == ["Who sails?", "Ann.", "And where?"]
    last = chat.chat_history(talk).orderBy("turn").collect()[-1]
    assert last.history == ["Who sails?", "Ann."]
