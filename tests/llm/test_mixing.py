"""Source mixing against budgets worked out by hand, on made-up rows."""

import math
from collections import Counter, defaultdict

import pytest

from phasewise.llm import mixing

SCHEMA = "doc_id long, source string, text string, weight string"


@pytest.fixture(scope="module")
def rows():
    """One source with most of the words, a small one, a nameless one, and one without any words."""
    sizes = {"web": [40 + i % 7 for i in range(300)], "books": [25] * 30, None: [60, 1, 0, 9]}
    texts = [(source, "w " * n) for source, counts in sizes.items() for n in counts]
    texts += [("silent", None), ("silent", ""), ("silent", " \n")]
    return [(i, source, text, "x") for i, (source, text) in enumerate(texts)]


def words_by_source(rows):
    total = Counter()
    for _, source, text, _ in rows:
        total[source] += len((text or "").split())
    return total


def flattest_mix(tokens, repetition):
    """The exponent at which the smallest source is repeated ``repetition`` times as often as the largest."""
    return max(0.0, 1 - math.log(repetition) / math.log(max(tokens) / min(tokens)))


@pytest.mark.parametrize("block_tokens", [mixing.BLOCK_TOKENS, 500])
@pytest.mark.parametrize("repetition", [1.5, 4.0])
def test_sources_get_their_budgets(spark, rows, monkeypatch, repetition, block_tokens):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", block_tokens)
    drawn = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(4), repetition=repetition).collect()
    tokens = words_by_source(rows)
    spoken = {source: n for source, n in tokens.items() if n}
    exponent = flattest_mix(spoken.values(), repetition)
    power = {source: n**exponent for source, n in spoken.items()}
    budget = sum(power.values()) * max(spoken.values()) ** (1 - exponent)

    got, epochs = Counter(), defaultdict(list)
    for r in drawn:
        got[r["source"]] += r["n_tokens"]
        epochs[r["doc_id"]].append(r["epoch"])
        assert r["weight"] == pytest.approx(power.get(r["source"], 0) / sum(power.values()), abs=1e-3)
    longest = max(len((text or "").split()) for _, _, text, _ in rows)
    for source, share in power.items():
        want = budget * share / sum(power.values())
        assert want - 1 - want * 1e-3 <= got[source] <= want + longest + want * 1e-3
    # No document is left out, and none comes again before the others of its source have come as often.
    assert epochs.keys() == {r[0] for r in rows}
    assert all(sorted(e) == list(range(len(e))) for e in epochs.values())
    times = defaultdict(set)
    for i, source, *_ in rows:
        times[source].add(len(epochs[i]))
    assert all(max(t) - min(t) <= 1 for t in times.values())
    assert times["silent"] == {1}


def test_rows_given_twice(spark, rows):
    """They are drawn one by one, and so is a row without an id."""
    twice = mixing.mix_sources(spark.createDataFrame([rows[0], rows[0], (None, "web", "w", None)], SCHEMA), repetition=2.0)
    assert sorted(str(r["doc_id"]) for r in twice.collect()) == ["0", "0", "None"]
