"""Chat windows of made-up conversations; some texts imitate the template's own marks."""

import random

from hypothesis import given
from hypothesis import strategies as st

from pantau.llm import chat

MARKS = ["#", "###", "</turn>", "\\", "\n", "### user\n", "<", "/turn>", "a", "é", "n"]


@given(st.lists(st.tuples(st.sampled_from(["user", "a\nb", "\\n", ""]), st.lists(st.sampled_from(MARKS)).map("".join)), max_size=5))
def test_every_text_is_read_back(turns):
    text = "".join(chat.format_turn(*t) for t in turns)
    assert [(role, said) for role, said, _, _ in chat.parse(text)] == turns
    assert all(chat.unescape(text[a:b]) == said for _, said, a, b in chat.parse(text))


def test_windows_cover_every_turn_once_within_the_budget(spark):
    rng = random.Random(2)
    rows = []
    for conv in [*range(40), None]:
        for turn in range(rng.randrange(1, 30)):
            role = "system" if turn == 0 and rng.random() < 0.5 else rng.choice(["user", "assistant", None])
            rows.append((conv, turn // 2 if conv == 7 else turn, role, rng.choice([None, "", "x" * rng.randrange(900), "".join(rng.choices(MARKS, k=50))]), "extra"))
    rows.append((99, 0, "assistant", "long " * 5000, "extra"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window string")
    made = chat.windows(turns, budget=400, history=100)
    read = {}
    for r in sorted(chat.read_turns(made).collect(), key=lambda r: (r.window, r.place)):
        if r.new:
            read.setdefault(r.conv_id, []).append((r.role, r.text))
            assert r.learned == (r.text if r.role == "assistant" else None)
        else:
            assert r.learned is None and (r.role, r.text) in read[r.conv_id]
    given_ = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[1], r[2] or "", r[3] or "")):
        given_.setdefault(conv, []).append((role or "", text or ""))
    assert read == given_
    for w in made.collect():
        new = chat.parse(w.text)[w.repeated :]
        assert len(w.text) <= 4 * 400 * 1.3 or len(new) == 1
        if w.window and given_[w.conv_id][0][0] == "system":
            assert chat.parse(w.text)[0][:2] == given_[w.conv_id][0]
    assert chat.windows(turns.limit(0)).count() == 0
