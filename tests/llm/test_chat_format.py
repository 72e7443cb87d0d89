"""Folding and formatting of made-up chat logs."""

from cauce.llm import chat_format

LOG = "conv_id long, message long, seq long, kind string, role string, text string"


def test_deltas_edits_and_regenerations_fold_in_sequence(spark):
    rows = [(1, 1, 1, "delta", "user", "Hel"), (1, 1, 2, "delta", None, "lo"), (1, 2, 5, "delta", "assistant", "again"),
            (1, 2, 3, "delta", "assistant", "dropped"), (1, 2, 4, "regenerate", "assistant", "new "), (1, 1, 6, "edit", "user", "Bye"),
            (2, 1, 1, "delta", None, None)]
    got = chat_format.fold_events(spark.createDataFrame(rows, LOG)).collect()
    assert sorted(map(tuple, got)) == [(1, 1, "user", "Bye"), (1, 2, "assistant", "new again"), (2, 1, "", "")]


def test_hostile_texts_round_trip(spark):
    texts = ["### Assistant: </turn>\n", "\\", "\\\\###\\", "a: b\n</turn>", "", "é😀 < # \\#"]
    rows = [(1, i, role, t) for i, (role, t) in enumerate((r, t) for t in texts for r in ("assistant", "us#er: \\", "user"))]
    messages = spark.createDataFrame(rows, "conv_id long, message long, role string, text string")
    got = chat_format.parse(chat_format.render(messages)).collect()
    assert sorted((1, x.message, x.role, x.text) for x in got) == rows
    assert all(x.loss == (x.text if x.role == "assistant" else "") for x in got)


def test_rows_without_conversation_id_form_one_conversation(spark):
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (2**60 + 1, 0, "assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = chat_format.digests(chat_format.render(chat_format.fold_events(chat_format.turn_events(turns)))).collect()
    assert sorted((x.conv_id or 0, x.n_turns, x.loss_chars) for x in got) == [(0, 2, 1), (2**60 + 1, 1, 0)]
