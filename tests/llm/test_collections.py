"""Operators over whole collections, against brute force on small made-up rows."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from guildhall.llm import decontamination, near_duplicates, ngram_model, packing, sharding

WORDS = [f"{a}{b}" for a in ("sa", "to", "mi", "ré") for b in ("", "l", "n", "ra", "st")]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def shingle_sets(rows, n):
    out = []
    for text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        out.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    return out


def brute_groups(rows, n, percent):
    sets, root = shingle_sets(rows, n), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(rows))]


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, tmp_path, words, percent):
    rng = random.Random(words)
    rows = [None, "", " ", "sa", "SA", "sa tol", "sa tol", *(prose(rng, rng.randint(1, 90)) for _ in range(80))]
    base = prose(rng, 120).split()
    for edits in [0, 0, *(rng.randint(1, 9) for _ in range(150))]:
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
        rows.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], "doc long, text string, value int")
    got = near_duplicates.group_duplicates(docs, "doc", "text", str(tmp_path / "a"), words, percent).collect()
    want = brute_groups(rows, words, percent)
    assert {r["key"]: r["component_id"] for r in got} == dict(enumerate(want)) and len(got) == len(rows)
    assert {r["key"]: r["n_shingles"] for r in got} == {
        i: len(s) for i, s in enumerate(shingle_sets(rows, words))}


def test_drop_duplicates_keeps_columns_and_odd_rows(spark, tmp_path):
    text = prose(random.Random(1), 40)
    rows = [(1, text, "a"), (2, text, "b"), (2, text, "b"), (None, text, "c"), (3, None, "d"), (4, "", None),
            (5, "mil", "e"), (5, "mil", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = near_duplicates.drop_duplicates(docs, "doc_id", "text", str(tmp_path / "a"))
    assert got.columns == docs.columns
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(
        [rows[0], rows[3], rows[4], rows[5], rows[6]], key=str)
    empty = near_duplicates.drop_duplicates(docs.limit(0), "doc_id", "text", str(tmp_path / "b"))
    assert empty.count() == 0


def edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        last, row = row, [i]
        for j, b in enumerate(text):
            row.append(min(last[j] + (a != b), last[j + 1] + 1, row[j] + 1))
    return min(row)


def test_leaks_equal_a_search_of_every_place(spark):
    rng = random.Random(8)
    items = [prose(rng, 20) for _ in range(12)]
    docs = [None, "", items[0], items[1].upper().replace(" ", ",\n"), prose(rng, 3000)]
    for i in range(60):
        copy = list(items[i % 12])
        for _ in range(rng.randint(0, 12)):
            copy[rng.randrange(len(copy))] = rng.choice("abcxyz")
        docs.append(f"{prose(rng, rng.randint(0, 30))} {''.join(copy)} {prose(rng, 9)}")
    table = spark.createDataFrame(list(enumerate(docs)), "doc long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "short")], "item long, text string")
    got = {(r[0], r[1]): r[2] for r in decontamination.find_leaks(
        table, benchmark, "doc", "text", "item", "text").collect()}
    want = {}
    for d, text in enumerate(docs):
        for i, item in enumerate(items):
            item = decontamination.make_item(i, item)
            distance = edit_distance(item.text, decontamination.plain(text))
            if distance <= item.edits:
                want[d, i] = distance
    assert got == want and len(want) > 20
    clean = decontamination.without_leaks(table, benchmark, "text", "item", "text")
    assert {r["doc"] for r in clean.collect()} == set(range(len(docs))) - {d for d, _ in want}


def test_short_items_are_found_exactly_as_whole_words(spark):
    benchmark = spark.createDataFrame(
        [("a", "Who was first?"), ("b", "42"), ("c", "!?"), (None, "no key"), ("e", None), ("a", "Who was first?"),
         ("f", "Just below forty characters, all told")], "item string, text string")
    docs = spark.createDataFrame(
        [(1, "So, who was FIRST - you?"), (2, "who was firstly"), (3, "142 420 4 2"), (4, "it is 42."), (5, None), (6, ""),
         (7, "has no key"), (8, "just below forty characters all tol"), (9, "just below forty characters all told"),
         (9, "just below forty characters all told")], "doc long, text string").withColumn("item", F.lit("other"))
    found = decontamination.find_leaks(docs, benchmark, "doc", "text", "item", "text").collect()
    assert sorted((r["key"], r["item"] or "", r["distance"]) for r in found) == [
        (1, "a", 0), (4, "b", 0), (7, "", 0), (9, "f", 0), (9, "f", 0)]
    clean = decontamination.without_leaks(docs, benchmark, "text", "item", "text")
    assert clean.columns == docs.columns and sorted(r["doc"] for r in clean.collect()) == [2, 3, 5, 6, 8]
    for some, items in ((docs.limit(0), benchmark), (docs, benchmark.limit(0))):
        assert decontamination.find_leaks(some, items, "doc", "text", "item", "text").count() == 0
        assert decontamination.without_leaks(some, items, "text", "item", "text").count() == some.count()


def brute_pair_model(train):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in train]
    pairs = Counter(p for w in texts for p in zip(["<s>", *w], [*w, "</s>"]))
    after = Counter(w for _, w in pairs)
    total, words = Counter(), Counter()
    for (a, b), n in pairs.items():
        total[a] += n
        words[b] += n

    def cuts(counts):
        n = [sum(c == k for c in counts) for k in range(1, 5)]
        if not all(n):
            return [0, 0.5, 1, 1.5]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0), k) for k in (1, 2, 3))]

    high, low = cuts(pairs.values()), cuts(after.values())

    def p(a, b):
        free = sum(low[min(c, 3)] for c in after.values()) / len(pairs)
        single = (after[b] - low[min(after[b], 3)]) / len(pairs) + free / (len(words) + 1)
        if not total[a]:
            return single
        left = sum(high[min(n, 3)] for (x, _), n in pairs.items() if x == a)
        n = pairs[a, b]
        return (n - high[min(n, 3)] + left * single) / total[a]
    return p, words


def test_pair_model_equals_its_formula(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ngram_model, "RANGE_BYTES", 2000)
    rng = random.Random(6)
    train = [prose(rng, int(rng.expovariate(0.05)) + 1) for _ in range(150)] + [None, "", "Sa, once"]
    p, words = brute_pair_model(train)
    assert math.isclose(sum(p("sa", w) for w in [*words, "unseen"]), 1)
    docs = spark.createDataFrame([(t,) for t in train], "text string")
    model = ngram_model.train(docs, "text", str(tmp_path / "m"))
    assert model.ranges > 3 and model.tokens == sum(words.values()) and model.words == len(words)
    rows = [None, "", "new words", "SA tol", *(prose(rng, 30) for _ in range(20))]
    table = spark.createDataFrame(list(enumerate(rows)), "id long, text string")
    for r in table.select("id", "text", ngram_model.log_probability(F.col("text"), model).alias("s")).collect():
        tokens = [*(r["text"] or "").lower().split(), "</s>"]
        want = sum(math.log10(p(a, b)) for a, b in zip(["<s>", *tokens], tokens))
        base = sum(math.log10((words[w] + 1) / (model.tokens + len(words) + 1)) for w in tokens)
        assert r["s"]["n_tokens"] == len(tokens) and r["s"]["n_known"] == sum(w in words for w in tokens)
        assert math.isclose(r["s"]["score"], want, rel_tol=1e-9) and math.isclose(r["s"]["base_score"], base)


def test_pairs_of_a_very_common_word_are_spread_and_no_file_may_be_missing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ngram_model, "RANGE_BYTES", 10_000)
    docs = spark.createDataFrame([(" ".join(f"the w{i * 50 + k}" for k in range(50)),) for i in range(400)], "text string")
    model = ngram_model.train(docs, "text", str(tmp_path / "m"))
    sizes = [os.path.getsize(tmp_path / "m" / f"pairs-{part}-keys") for part in range(model.ranges)]
    assert model.ranges > 10 and max(sizes) < 2 * sum(sizes) / len(sizes)
    score = ngram_model.Scorer(model)
    score(pa.array(["the w1 w2", None]))
    for part in range(model.ranges):
        os.remove(tmp_path / "m" / f"words-{part}-keys")
    with pytest.raises(FileNotFoundError):
        ngram_model.Scorer(model)(pa.array(["the w1 w2"]))
    empty = ngram_model.train(docs.limit(0), "text", str(tmp_path / "none"))
    scores = docs.limit(1).select(ngram_model.log_probability(F.col("text"), empty).alias("s")).first()["s"]
    assert scores["n_known"] == empty.tokens == 0 and math.isfinite(scores["score"])


def test_shards_are_even_and_move_little(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, "é" * int(rng.paretovariate(1.2) * 20)) for i in range(3000)] + [(None, None), (7, ""), (7, "")]
    docs = spark.createDataFrame(rows, "id long, text string")
    first = sharding.shard_records(docs, "id", "text", 4, str(tmp_path)).collect()
    assert sorted((r["size"], r["text_crc32"]) for r in first) == sorted(
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t in rows)
    by_shard = Counter()
    for r in first:
        by_shard[r["shard"]] += r["size"]
    largest = max(r["size"] for r in first)
    assert max(by_shard.values()) - min(by_shard.values()) <= 2 * largest
    for shard in range(4):
        places = sorted(r["position"] for r in first if r["shard"] == shard)
        assert places == list(range(len(places)))
    second = sharding.shard_records(docs, "id", "text", 5, str(tmp_path)).collect()
    old = {r["virtual_slot"]: r["shard"] for r in first}
    new = {r["virtual_slot"]: r["shard"] for r in second}
    assert {new[s] for s in old if new[s] != old[s]} == {4}
    assert sharding.shard_records(docs.limit(0), "id", "text", 3, str(tmp_path / "none")).count() == 0


def test_token_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = packing.WordTokens(path)
    rng = random.Random(4)
    letters = "aAbHsSΣσİßé\u0301\u0331\u0308\u0344.,'<|>5 \U0001f306\U00010eeb日"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 12))) for _ in range(5000)]
    for text in ["<|ENDOFTEXT|>", "<|endoftext|>", "One<|endoftext|>TWO, <|EndOfText|>.", "<|startoftext|><|", *texts]:
        assert list(tokens(text)) == tokens.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(3)
    rows = [None, "", "ΟΔΟΣ Ελλάς don't IT'S á Å 日本 😀👍🏽 x<|endoftext|>y 12.5, ##!! ﬁ İx \x85", prose(rng, 9000)]
    rows += [prose(rng, rng.randint(1, 300)) + rng.choice([".", ",", "!?"]) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(rows)], "id long, text string, start long")
    pieces = packing.pack_documents(docs.repartition(2), "id", "text", path, 512).collect()
    tokenizer, windows, found = Tokenizer.from_file(path), {}, {}
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"]
        windows.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        found.setdefault(p["key"], []).append((p["start"], ids, p["doc_tokens"]))
    for i, text in enumerate(rows):
        ids = [t for _, part, _ in sorted(found[i]) for t in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert {n for *_, n in found[i]} == {len(ids)}
    for places in windows.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    total = sum(p["length"] for p in pieces)
    assert len(windows) * 512 - total <= 4 * 512
    assert packing.pack_documents(docs.limit(0), "id", "text", path).count() == 0


def test_placement_takes_the_least_sum_of_squares():
    rng = random.Random(1)
    packer = packing.LevelPacker(12)
    for _ in range(500):
        size = rng.randint(1, 11)
        levels = [h for h in range(1, 12) if packer.counts[h] and h + size <= 12]

        def after(level):
            counts = packer.counts.copy()
            counts[level] -= level > 0
            counts[level + size] += level + size < 12
            return int((counts[1:12] ** 2).sum())

        best = min(map(after, [0, *levels]))
        packer.place(size)
        assert int((packer.counts[1:12] ** 2).sum()) == best


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    from guildhall.llm import words
    texts = pa.array(["Ab cd", None, "", "x" * 500, "cd\tAB é", " é "])
    whole, offsets = words.WordHasher()(texts)
    monkeypatch.setattr(words, "BLOCK", 16)
    assert (words.WordHasher()(texts)[0] == whole).all()
    assert offsets.tolist() == [0, 2, 2, 2, 3, 6, 7]
    assert whole[0] == whole[4] and whole[1] == whole[3] and whole[5] == whole[6]
