"""Phrases, conversation repair and secrets, against brute force on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from guildhall.llm import conversations, phrases, secrets

DOCS = "id long, text string, lang string, phrase int"


def brute_phrases(rows, least, top, percent):
    count, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                count[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in found.items():
            inside = any(percent * a <= 100 * b and len(q) > len(p)
                         and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in found.items())
            if not inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("shard", [300, 4 << 20])
def test_phrases_equal_full_counts(spark, monkeypatch, shard):
    """Shards of 300 bytes all report everything; one big shard reports its share only."""
    monkeypatch.setattr(phrases, "SHARD", shard)
    rng = random.Random(3)
    words = ["New", "new", "york", "Été", "a", "b'c", "tea", "\x0b", "pot,", "end.", "x\ty", "lo  ng", "日本"]
    rows = [(i, " ".join(rng.choices(words, weights=range(13, 0, -1), k=rng.randint(0, 40))),
             rng.choice(["en", "en", None, "und", ""]), 1) for i in range(120)]
    rows += [(0, None, "en", 1), (0, "", None, 1), rows[0], rows[0], (1, "tea pot " * 900, "en", None), (2, ".", "xx", 1)]
    got = phrases.find_phrases(spark.createDataFrame(rows, DOCS), "text", "lang", 5, 25, 80)
    want = brute_phrases(rows, 5, 25, 80)
    assert len(want) > 50 and sorted(map(tuple, got.collect())) == want


def test_phrases_of_no_texts(spark):
    assert phrases.find_phrases(spark.createDataFrame([], DOCS), "text", "lang").count() == 0


def test_shards_report_short_hashes(spark):
    """What shards report makes most of the shuffled data, so hashes have no more bits than they need."""
    texts = spark.createDataFrame([("en", " ".join(f"w{i}" for i in range(300)))], "lang string, text string")
    reports = phrases.mine_shards(texts, (2,), 1, phrases.SHARD).collect()
    assert len(reports) == 299 and all(0 <= r["hash"] < 1 << phrases.REPORTED for r in reports)


# The turns below are made up for the tests.
TURNS = "chat long, n long, role string, text string, step string"


def cheapest_repair(turns):
    """Cost, letters and roles of the best repair, by trying all edits up to the cost of deleting everything."""
    best, stack = (4 * len(turns), "D" * len(turns), ""), [(0, 0, "", "")]
    while stack:
        cost, i, edits, roles = stack.pop()
        if cost > best[0]:
            continue
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits, roles))
        stack += [(cost + 3, i, edits + "I", roles + role) for role in "ua"]
        if i < len(turns):
            role, fault = turns[i]
            stack.append((cost + 4, i + 1, edits + "D", roles))
            if fault in (None, "truncated"):
                cost += 3 * (fault == "truncated")
                stack.append((cost, i + 1, edits + "K", roles + role[:1]))
                stack += [(cost + 3, i + 1, edits + "R", roles + new) for new in "ua"]
    return best


def test_repair_equals_all_edits(spark):
    rng = random.Random(8)
    rows, want = [], {}
    for chat in range(150):
        turns, seen = [], set()
        for n in range(rng.randint(1, 5)):
            role, text = rng.choice(["user", "assistant", "system", None]), rng.choice(["Hi.", f"So {n}?", "but", " \n", None, "é! "])
            rows.append((chat, n, role, text, "x"))
            fault = ("blank" if not (text or "").strip() else "duplicate" if (role, text) in seen
                     else "truncated" if text == "but" else None)
            seen.add((role, text))
            turns.append((role or "?", fault))
        cost, edits, _ = cheapest_repair(turns)
        want[chat] = cost, edits, Counter(f for _, f in turns if f)
    frame = spark.createDataFrame(rows, TURNS).repartition(5)
    for row in conversations.repair_reports(frame, "chat", "n", "role", "text").collect():
        cost, edits, faults = want.pop(row.chat)
        assert (row.cost, row.audit) == (cost, edits)
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults[f] for f in ("blank", "duplicate", "truncated"))
    assert not want


def test_repaired_turns_and_report_agree(spark):
    rows = [(1, None, "system", "Be kind.", ""), (1, 2, "user", "Hi!", ""), (1, 2, "user", "Hi!", ""), (1, 5, "user", "More?", ""),
            (1, 6, "assistant", "Because", ""), (2, 1, "user", None, ""), (None, 1, "assistant", "Yes.", "")]
    frame = spark.createDataFrame(rows, TURNS)
    edits = conversations.repair_turns(frame, "chat", "n", "role", "text").orderBy("chat", "step").collect()
    first = [(e.edit, e.turn, e.fault, e.role, e.text) for e in edits if e.chat == 1]
    assert first == [
        ("K", None, None, "system", "Be kind."), ("K", 2, None, "user", "Hi!"), ("D", 2, "duplicate", None, None),
        ("I", None, None, "assistant", ""), ("K", 5, None, "user", "More?"), ("K", 6, "truncated", "assistant", "Because")]
    report = {r.chat: r for r in conversations.repair_reports(frame, "chat", "n", "role", "text").collect()}
    kept = "\n".join(f"{role}:{text}" for _, _, _, role, text in first if role)
    assert report[1].repaired_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert (report[1].gaps, report[1].illegal, report[2].audit, report[None].audit) == (2, 2, "D", "IK")
    assert conversations.repair_turns(frame.limit(0), "chat", "n", "role", "text").count() == 0


def test_long_conversations_hold_few_turns():
    rng, repair, most = random.Random(1), conversations.Repair(), 0
    for n in range(20_000):
        turn = conversations.Turn(n, rng.choice(["user", "assistant", "system"]), "x", rng.choice([None, "truncated", "blank"]))
        list(repair.add(turn))
        most = max(most, repair.waiting)
    assert most < 100


# The credentials below are made up for the tests.
HEX = "9f3ac1d27be04586a1c7d2e93b5f6a08"
KEY = "q7Zt2LmX9vKd4RwPz8NsB3hYc6Ta"


def test_secrets_by_format_and_entropy(spark):
    texts = [
        None, "", "nothing here", f"é API_KEY = '{KEY}' end", f"id AKIA{'QX7Z' * 4} and {HEX}", f"see {KEY}, ok",
        "token: short", "secret: token: abcdefgh", "paſsword=abcdefgh1", f"{HEX[:31]} " * 2, "A" * 5000, "internationalization-of-names2024",
        "123e4567-e89b-12d3-a456-426614174000", "EXAMPLEq7Zt2LmX9vKd4RwPz8", f"{'z' * 40}{KEY}{'y' * 40}", f"password={KEY} {KEY}"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = {r.id: [tuple(s) for s in r.s] for r in frame.select("id", secrets.find_secrets(F.col("text")).alias("s")).collect()}
    assert got[3] == [("assign", 2, 13 + len(KEY))]
    assert got[4] == [("access", 3, 23), ("hex", 28, 60)]
    assert got[5] == [("entropy", 4, 4 + len(KEY))]
    (kind, start, end), = got[14]
    assert kind == "entropy" and 20 < start <= 40 and 40 + len(KEY) <= end < 90
    assert [s[0] for s in got[15]] == ["assign", "entropy"]
    assert not any(got[i] for i in (0, 1, 2, 6, 7, 8, 10, 11, 12, 13))
    assert [s[0] for s in got[9]] == ["entropy"] * 2


def test_sliding_entropy_equals_counting_anew():
    import math
    rng = random.Random(2)
    text = "".join(rng.choices("abcdef0123", k=300))
    for i, bits in enumerate(secrets.window_bits(text)):
        window = Counter(text[i:i + secrets.WINDOW])
        want = -sum(c / secrets.WINDOW * math.log2(c / secrets.WINDOW) for c in window.values())
        assert abs(bits - want) < 1e-9
    assert i == 300 - secrets.WINDOW
