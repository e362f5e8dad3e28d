"""Periodic runs, exact duplicates and the conversation trie against brute force, on made-up rows."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from phasewise.llm import conversation_trie, exact_duplicates, periodic_runs


def runs_by_definition(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if equal:
                continue
            length = i - start + period
            stretch = words[start: start + length]
            if length >= max(6, 4 * period) and not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def repeating():
    """Texts over few words, so that runs of all kinds occur, and texts with a long period."""
    rng = random.Random(3)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randrange(200))) for _ in range(150)]
    for period in [*range(1, 25), 56, 57, 58, 170, 180]:
        unit = [f"w{rng.randrange(9)}" for _ in range(period)]
        length = period * 4 + rng.randrange(-1, period + 2)
        texts.append(" ".join(["x"] * rng.randrange(9) + (unit * 6)[:length] + ["y"] * rng.randrange(9)))
    texts += [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "a a " * 7, "é\x0bé\fé\té\né\ré", "ab " * 20_000,
              " ".join(f"n{i}" for i in range(30_000)), texts[0], texts[0]]
    return texts


def test_periodic_runs(spark, repeating):
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(repeating)], "doc_id long, text string, periodic int")
    found = periodic_runs.periodic_runs(df).collect()
    assert len(found) == len(repeating)
    total = 0
    for r in found:
        words = (repeating[r["doc_id"]] or "").encode().split()
        if len(words) == 20_000:
            want = [(0, 20_000, 1)]
        elif len(words) == 30_000:
            want = []
        else:
            want = runs_by_definition(words)
        total += len(want)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(run) for run in r["periodic"]["runs"]] == want
        assert r["periodic"]["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert r["periodic"]["n_words"] == len(words)
    assert total > 300
    assert periodic_runs.periodic_runs(df.limit(0)).count() == 0


@pytest.mark.parametrize("table_bytes", [exact_duplicates.TABLE_BYTES, 3000])
def test_exact_duplicates(spark, table_bytes):
    """With a small table the texts are dealt to buckets several times."""
    rng = random.Random(8)
    common = "The Same " * 40
    rows = [(i, common.upper() if i % 2 else common) for i in range(0, 900, 3)]
    rows += [(i, f"Text {rng.randrange(250)} " * rng.randrange(1, 4)) for i in range(1000, 1600)]
    rows += [(2000, None), (2001, ""), (2002, "É"), (2003, "é"), (2004, "x" * 50_000), (2005, "X" * 50_000),
             (2006, "twice"), (2006, "twice"), (None, "twice"), (None, "no id"), (None, "no id"), (2007, "\0"), (2008, " ")]
    df = spark.createDataFrame([(*r, "t") for r in rows], "doc_id long, text string, text_sha256 string").repartition(5)
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").encode().lower()].append(i)
    want = sorted((str(i), str(max((k for k in ids if k is not None), default=None)), len(ids),
                   hashlib.sha256(text).hexdigest()) for text, ids in groups.items() for i in ids)
    found = exact_duplicates.exact_duplicates(df, table_bytes=table_bytes).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in found) == want
    kept = [r for r in found if r["kept"]]
    assert len(kept) == len(groups) == len({r["text_sha256"] for r in kept})
    assert all(r["doc_id"] == r["keep_id"] for r in kept)
    assert exact_duplicates.exact_duplicates(df.limit(0)).count() == 0


def test_buckets_fit(spark):
    texts = spark.range(2000).select(F.xxhash64("id").alias("hash"), F.lit(100).alias("n_bytes")).unionByName(
        spark.range(50).select(F.lit(5).cast("long").alias("hash"), F.lit(90_000).alias("n_bytes")))
    held = (exact_duplicates.deal_to_buckets(texts, 2000).groupBy("bucket")
            .agg(F.count_distinct("hash").alias("texts"), F.sum("n_bytes").alias("held")).collect())
    assert sum(r["texts"] for r in held) == 2001
    assert all(r["held"] <= 2000 or r["texts"] == 1 for r in held)


@pytest.mark.parametrize("shard", [conversation_trie.SHARD_CONVERSATIONS, 7])
def test_conversation_trie(spark, shard):
    """Made-up chats over few turns, so that they share openings; shards of seven must add up to the same trie."""
    rng = random.Random(2)
    chats = {c: [(rng.choice("us"), rng.choice(["", "hi", "ho ho", "é"])) for _ in range(rng.randrange(1, 6))]
             for c in range(0, 600, 2)}
    chats |= {c: [("u", "hi")] for c in range(1, 300, 2)} | {1001: [("u", "x")] * 300}
    rows = [(c, n if n else None, None if role == "s" and c % 4 else role, text or None)
            for c, chat in chats.items() for n, (role, text) in enumerate(chat)]
    chats = {c: tuple(("" if role == "s" and c % 4 else role, text) for role, text in chat) for c, chat in chats.items()}
    table = spark.createDataFrame(rows + [(None, 1, "u", "lost")], "conv_id long, turn int, role string, text string")
    gathered = conversation_trie.gather_turns(table.withColumn("turns", F.lit(1)).repartition(4))
    chats |= {2000: (), 2001: ()}
    silent = spark.createDataFrame([(2000, []), (2001, None)], "conv_id long, turns array<struct<key: binary, n_chars: int>>")
    nodes, ends = conversation_trie.conversation_trie(gathered.unionByName(silent), shard)

    members, children = defaultdict(list), defaultdict(set)
    for c, chat in chats.items():
        for depth in range(len(chat) + 1):
            members[chat[:depth]].append(c)
            if depth:
                children[chat[: depth - 1]].add(chat[:depth])
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[k] for k in children[path]) or 1
        saved[path] = sum(saved[k] for k in children[path]) + (len(members[path]) - 1) * len(path[-1][1] if path else "")
    lists = {path: sorted(c for c in ids if len(chats[c]) == len(path)) for path, ids in members.items()}
    want = sorted((min(ids), len(path), min(members[path[:-1]]) if path else -1, len(ids), len(lists[path]),
                   len(children[path]), leaves[path], saved[path]) for path, ids in members.items())
    found = nodes.collect()
    assert sorted((r["conv_id"], r["depth"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_convs"], r["n_ends"],
                   r["n_children"], r["n_leaves"], r["saved_chars"]) for r in found) == want
    digests = {bytes(r["node"]): r["ends_sha256"] for r in conversation_trie.list_digests(ends).collect()}
    assert sorted(digests.values()) == sorted(
        hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for ids in lists.values() if ids)
    assert conversation_trie.conversation_trie(gathered.limit(0))[0].count() == 0
