"""Chat formatting and fill-in-middle: exact round trips over odd texts; all texts are made up here."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from geoconcord.llm import chat_format, queries
from geoconcord.llm.fill_in_middle import Settings, fill_in_middle, rearranged, restored_text

# Pieces that collide with template marks and their escapes.
PIECES = ["\\", "\\\\", "<turn>", "</turn>", "\n", "</turn", ">", "<turn", "assistant", " ok", "ü", "<P>", "<S>", "<M>"]


def _odd_texts(seed, count, pieces=PIECES):
    rng = random.Random(seed)
    return ["", "\\", "\n", "plain"] + ["".join(rng.choices(pieces, k=rng.randint(1, 9))) for _ in range(count)]


def test_any_conversation_is_read_back_as_it_was():
    texts = _odd_texts(1, 3000)
    roles = _odd_texts(2, 3000)
    turns = [chat_format.render(r, t) for r, t in zip(roles, texts)]
    assert all(formatted[start:end] == chat_format.escaped(t, "</turn>") or formatted[start:end] == t
               for (formatted, start, end), t in zip(turns, texts))
    assert [t[:2] for t in chat_format.parse("".join(t[0] for t in turns))] == list(zip(roles, texts))


def test_texts_without_marks_are_not_escaped():
    assert chat_format.render("user", r"C:\new \### a < b")[0] == "<turn>user\n" r"C:\new \### a < b</turn>" "\n"


@pytest.mark.parametrize("text", ["user", "<turn>user\nhello", "<turn>user</turn>\n", "<turn>user\na<turn>b</turn>\n",
                                  "<turn>user\na</turn>", "<turn>user\na\\</turn>\n"])
def test_incomplete_turns_are_refused(text):
    with pytest.raises(chat_format.GrammarError):
        chat_format.parse(text)


def test_long_runs_of_backslashes_take_no_long_time():
    text = "\\" * 300_000 + "x" + "\\" * 300_001
    assert chat_format.parse(chat_format.render("user", text)[0])[0][1] == text


def test_conversation_digests(spark):
    rows = [(1, 1, "assistant", "b</turn>"), (1, 0, "user", "a"), (1, None, None, None), (1, 2, "assistant", "ç\\"),
            (2, 0, "assistant", None), (2, 0, "assistant", None), (None, 0, "user", "lost")]
    turns = spark.createDataFrame([(*r, "x") for r in rows],
                                  "conv_id long, turn long, role string, text string, formatted string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: r[1:5] for r in chat_format.conversation_digests(turns.repartition(3)).collect()}
    assert got == {1: (4, sha("user\na\nassistant\nb</turn>\nassistant\nç\\\n\n\n"), 10, sha("b</turn>ç\\")),
                   2: (2, sha("assistant\n\nassistant\n\n"), 0, sha("")), None: (1, sha("user\nlost\n"), 0, sha(""))}
    assert chat_format.conversation_digests(turns.where("false")).collect() == []


def test_middles_are_cut_at_line_ends_and_texts_restored(spark):
    texts = [None, "\n", "a\nb", "a\n\nb\n", "x" * 100_000, "\u2028a\r\nb"] + _odd_texts(3, 300, PIECES[:11] + ["\n"] * 5)
    docs = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    cut = docs.select("doc_id", "text", fill_in_middle(F.col("text"), F.col("doc_id")).alias("cut")) \
        .select("doc_id", "text", "cut.*", restored_text(F.col("cut.output"), F.col("cut.form")).alias("restored")).collect()
    assert {r.form for r in cut} == {"plain", "psm", "spm"}
    for r in cut:
        text = r.text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert (r.n, r.restored) == (len(lines), text)
        if r.form == "plain":
            assert r.output == text and not text
            continue
        h = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        a, b = sorted(int(h[i:i + 8], 16) % (r.n + 1) for i in (0, 8))
        p, m, s = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
        assert r.output == (f"<P>{p}<S>{s}<M>{m}" if r.form == "psm" else f"<S>{s}<P>{p}<M>{m}")
        assert (r.prefix_chars, r.middle_chars) == (len(p), len(m))


def test_marked_texts_and_those_beyond_the_rate_stay_plain():
    assert rearranged("a\n<S>b", "1", Settings())[1:] == ("plain", None, None, "a\n<S>b")
    forms = [rearranged("a\nb", str(i), Settings(rate=30, suffix_first=100))[1] for i in range(1000)]
    assert 230 < forms.count("spm") < 370 and forms.count("psm") == 0


def test_jobs_cover_whole_tables(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", F.sha2("text", 256).alias("sha"))
    cut = queries.middles_to_fill(spark, small_tables)
    assert cut.join(docs, "doc_id").where("sha = restored_sha256").count() == docs.count()
