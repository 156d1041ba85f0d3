"""Chat windows, fill-in-the-middle texts and the draw of documents like a target collection."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from metermart.llm import chat_format, queries
from metermart.llm.chat_format import Template, format_conversations, read_conversations, text_pieces
from metermart.llm.fill_middle import LINE, fill_in_middle, restored
from metermart.llm.resampling import long_checksum, resample, run_checksums

CHAT = "conv_id long, turn long, role string, text string, window int, section string"
FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def made_up_chats():
    """Made-up conversations: marks in texts and roles, nulls, repeated rows, empty texts and a very long one."""
    rows = [(1, 0, "system", "be kind"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", r"<\/s>[\\INST]</s>"),
            (2, 0, "user", None), (2, 0, "user", None), (2, 1, None, "x"), (2, None, "assistant", "last"),
            (3, 5, "assistant", ""), (3, 6, "</s>", "[INST"), (None, 0, "user", "no number"), (4, 0, "user", "word " * 50_000)]
    rows += [(5, i, ["user", "assistant"][i % 2], f"line {i}\n" * (i % 7)) for i in range(1, 60)] + [(5, 0, "system", "short")]
    return [(*row, 9, "x") for row in rows]


def turns_of(rows):
    wanted = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        wanted[conv].append((turn is None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(turns)] for conv, turns in wanted.items()}


@pytest.mark.parametrize("budget, history, section", [(2048, 512, 10_000), (60, 20, 10_000), (60, 20, 7), (1, 0, 7)])
def test_windows_read_back_as_the_conversations(spark, monkeypatch, budget, history, section):
    monkeypatch.setattr(chat_format, "SECTION", section)
    monkeypatch.setattr(chat_format, "SHARED", min(3, section))
    windows = format_conversations(spark.createDataFrame(made_up_chats(), CHAT), budget, history)
    wanted = turns_of(made_up_chats())
    got = {r.conv_id: r for r in read_conversations(windows).collect()}
    assert {conv: [tuple(t) for t in r.turns] for conv, r in got.items()} == wanted
    assert {conv: r.learnt for conv, r in got.items()} == {
        conv: [text for role, text in turns if role == "assistant"] for conv, turns in wanted.items()}
    for r in windows.withColumn("tokens", text_pieces(F.col("text"))).where("conv_id = 5").collect():
        first = r.section == 0 and r.window == 1
        assert r.text.startswith("[INST]system[/INST]short</s>") and (r.n_repeated > 0) != first
        assert r.text.count("</s>") == r.n_repeated + r.n_turns
        own = sum(t.count("line") for t in r.text.split("</s>")[r.n_repeated:])
        assert budget == 1 or r.n_turns == 1 or 2 * own + 3 * r.n_turns <= budget


def test_history_is_repeated_but_not_learnt_again(spark):
    rows = [(1, i, "assistant", f"answer {i}", 0, "") for i in range(8)]
    windows = format_conversations(spark.createDataFrame(rows, CHAT), budget=22, history=6).orderBy("window").collect()
    assert [(w.n_repeated, w.n_turns) for w in windows] == [(0, 2), (1, 2), (1, 2), (1, 2)]
    assert [[w.text[s.start:s.end] for s in w.loss] for w in windows] == [
        [f"answer {i}", f"answer {i + 1}"] for i in (0, 2, 4, 6)]


def test_other_templates_and_no_conversations(spark):
    other = Template("<|start|>", "{body}", "@end")
    chats = spark.createDataFrame([(1, 0, "user", "@end {body} @\\end <|start|>", 0, "")], CHAT)
    assert read_conversations(format_conversations(chats, template=other), other).first().turns[0].text == chats.first().text
    assert read_conversations(format_conversations(chats.where("false"))).count() == 0
    with pytest.raises(ValueError):
        Template(closing="<<s>")


DOCS = "doc_id long, text string, n int, form string, weight string"


def test_texts_are_cut_between_lines_and_restored(spark):
    texts = ["a\nb\nc", "\n\n", "one line", "", None, "with <S> mark\n", "é\n😀\n" * 3, "x" * 200_000 + "\n" + "y\n" * 100_000]
    docs = spark.createDataFrame([(i, t, 1, "f", "w") for i, t in enumerate(texts)] + [(None, "no\nnumber", 1, "f", "w")], DOCS)
    rows = fill_in_middle(docs).withColumn("back", restored(F.col("fim.output"), F.col("fim.form"))).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text, units = r.text or "", re.findall(LINE, r.text or "")
        assert r.back == text and r.fim.n == len(units) and (r.form, r.weight) == ("f", "w")
        if not text or "<S>" in text:
            assert (r.fim.form, r.fim.output, r.fim.prefix_chars) == ("plain", text, None)
            continue
        digits = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digits[8 * i:8 * i + 8], 16) for i in range(4)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
        assert (r.fim.prefix_chars, r.fim.middle_chars) == (len(prefix), len(middle))
        assert r.fim.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert {r.fim.form for r in fill_in_middle(docs, rate=0).collect()} == {"plain"}
    assert fill_in_middle(docs.where("false")).count() == 0


def test_every_document_of_the_folder_is_restored(spark):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{FOLDER}/documents.parquet").select("doc_id", "text").collect()}
    rows = queries.middle_rearrangement(spark, FOLDER).collect()
    assert {r.doc_id: r.restored_sha256 for r in rows} == {
        doc: hashlib.sha256(text.encode()).hexdigest() for doc, text in texts.items()}
    assert {r.form for r in rows} == {"psm", "spm"}


def test_checksums_of_word_runs():
    random = np.random.default_rng(1)
    data = random.integers(0, 256, 70_000, np.uint8).tobytes()
    for size in (1, 2, 3, 4, 63, 64, 65, 67, 68, 128, 129, 70_000):
        assert long_checksum(data[:size]) == zlib.crc32(data[:size])
    words = [data[i:i + size] for i, size in enumerate(random.choice([1, 2, 5, 31, 32, 33, 63, 64, 65, 500], 2000).tolist())]
    for more, found in enumerate(run_checksums(words, 3)):
        assert found.tolist() == [zlib.crc32(b" ".join(words[i:i + more + 1])) for i in range(len(words) - more)]


def brute_force_draw(docs, target):
    """The draw written with loops, for (doc_id, text) pairs."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    held = [(doc, *runs(text)) for doc, text in docs]
    s, t = Counter(b for *_, found in held for b in found), Counter(b for text in target for b in runs(text)[1])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    rows = []
    for doc, words, found in held:
        gains = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append((words >= 20, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), doc, len(found), weight))
    drawn = sorted((r for r in rows if r[0]), key=lambda r: (-r[1], r[2] is None, r[2] or 0))
    places = {id(r): place for place, r in enumerate(drawn[:25 * len(drawn) // 100], 1)}
    return Counter((r[2], r[3], r[4], r[1], places.get(id(r))) for r in rows)


def test_draw_equals_a_plain_loop(spark):
    table = lambda name: spark.read.parquet(f"{FOLDER}/{name}.parquet")
    wanted = brute_force_draw([tuple(r) for r in table("documents").select("doc_id", "text").collect()],
                              [r.text for r in table("benchmark").collect()])
    assert Counter(map(tuple, queries.target_resampling(spark, FOLDER).collect())) == wanted


def test_draw_from_odd_documents(spark):
    texts = [None, "", "...", "word " * 30, "Word " * 30, "é" * 200_000, "the cat sat on a mat " * 20, "a b c d " * 60_000]
    docs = [(i, text) for i, text in enumerate(texts)] + [(None, "one two " * 15), (3, texts[3])]
    frame = lambda rows: spark.createDataFrame([(*row, 1, "f", "w") for row in rows], DOCS)
    assert Counter(map(tuple, resample(frame(docs), frame([(0, "The cat sat")])).collect())) == brute_force_draw(docs, ["The cat sat"])
    assert Counter(map(tuple, resample(frame(docs), frame([]))
                       .collect())) == brute_force_draw(docs, [])
    assert resample(frame([]), frame(docs)).count() == 0
