"""Phrase counts, source mixes and filter audits against plain versions of the same rules."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest

from pitlane.llm import collocations, filter_audit, source_mix

WORD = r"[^\x20\x09-\x0D]+"


def made_up_rows(seed: int, n: int) -> list[tuple]:
    """Random word salad for the tests with odd rows: nulls, empty texts, repeats, one long text."""
    rnd = random.Random(seed)
    words = ["New", "york", "city", "é", "日本", "a\x00b", "of", "the", "THE", "x1", "#", "1.5", "\x1c", *"pqrstuvw"]
    rows = [(None, None, None, None), (1, "", "en", "s1"), (2, " \t\n", "en", ""), (3, "New York City " * 300, None, "s2")]
    for i in range(n):
        text = "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "\t", ", ", "\n", "."]) for _ in range(rnd.choice([1, 30, 90])))
        rows.append((10 + i, text, rnd.choice(["en", "en", "fr", None]), rnd.choice(["s1", "s1", "s2", "s3", None])))
    copies = [(500 + i, t, lang, s) for i, (_, t, lang, s) in enumerate(rows[:12])]
    return rows + copies + rows[8:11]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return made_up_rows(3, 60)


@pytest.fixture(scope="module")
def docs(spark, rows):
    wide = [(*r, 1, "clash") for r in rows]
    return spark.createDataFrame(wide, "doc_id bigint, text string, lang string, source string, n int, part string").repartition(3)


def plain_collocations(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang, _ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        longer = [p for p, c in f.items() if len(p) == 3 and c >= least]
        found = []
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            if len(p) == 2 and any(p in (q[:2], q[1:]) and 100 * f[q] >= 50 * a for q in longer):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return out


@pytest.mark.parametrize(("width", "top"), [(None, 2000), (2, 25), (5, 2000)])
def test_collocations(docs, rows, monkeypatch, width, top):
    if width:
        monkeypatch.setattr(collocations, "number_width", lambda *_: width)
        monkeypatch.setattr(collocations, "PART_KEYS", 100)
    got = collocations.collocations(docs, least=4, top=top).collect()
    assert len(got) > 20
    assert {tuple(r) for r in got} == plain_collocations(rows, 4, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_words_that_share_a_number_get_their_own(docs, rows, monkeypatch):
    """With numbers of one byte most words share theirs."""
    monkeypatch.setattr(collocations, "number_width", lambda *_: 1)
    assert {tuple(r) for r in collocations.collocations(docs, least=12).collect()} == plain_collocations(rows, 12, 2000)


def test_phrase_keys_are_invertible():
    rng = np.random.default_rng(1)
    for n_words in (2, 3):
        for width in (3, 5):
            phrase = [rng.integers(0, 1 << (8 * width), 500).astype(np.uint64) for _ in range(n_words)]
            spread = [phrase[0] ^ collocations.spread(phrase, width), *phrase[1:]]
            back = collocations.unpacked(collocations.packed(spread, width), n_words, width)
            back[0] = back[0] ^ collocations.spread(back, width)
            assert all((x == y).all() for x, y in zip(back, phrase, strict=True))


def test_scores_are_exact_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    a, l, r = 7_654_321_098_765, 9_876_543_210_987, 8_765_432_109_877
    wide = lambda v: F.lit(v).cast("decimal(16,0)")
    score = F.call_function("div", wide(a) * wide(a) * F.lit(1_000_000), wide(l) * wide(r))
    assert spark.range(1).select(score).first()[0] == 10**6 * a * a // (l * r)


def plain_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target: dict[str | None, Fraction] = {}
    budget = Fraction(3 * sum(sizes.values()), 2)
    while True:
        rest = [s for s in names if s not in target]
        left = budget - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        full = [s for s in rest if share[s] > 2 * sizes[s] or sizes[s] == 0]
        if not full:
            return target | share
        target |= {s: Fraction(2 * sizes[s]) for s in full}


def test_mix_meets_the_targets(docs, rows):
    plan = source_mix.mix_plan(docs).collect()
    assert sorted((r["id"] or 0, r["size"]) for r in plan) == sorted((r[0] or 0, len(re.findall(WORD, r[1] or ""))) for r in rows)
    sizes, taken = Counter(), Counter()
    for r in plan:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    target = plain_targets(sizes)
    for r in plan:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(float(target[r["source"]]))
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    again = source_mix.mix_plan(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, plan))
    assert source_mix.mix_plan(docs.limit(0)).count() == 0


def test_targets_stop_at_the_limit(spark):
    for sizes in ({"a": 10, "b": 500, "c": 90, "d": 0, None: 7}, {"a": 5}, {"a": 0}, {"b": 1000, "a": 1, "ab": 1, "c": 400}):
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
        got = {r["source"]: r["target"] for r in source_mix.source_targets(df).collect()}
        assert got == pytest.approx({s: float(t) for s, t in plain_targets(sizes).items()})


def test_every_beginning_of_the_mix_has_the_proportions(docs):
    plan = source_mix.mix_plan(docs).select("source", "target", "taken").distinct().collect()
    mixed = source_mix.mix_documents(docs).collect()
    assert all(len(re.findall(WORD, r["text"])) == r["words"] for r in mixed)
    assert sum(r["words"] for r in mixed) == sum(r["taken"] for r in source_mix.mix_plan(docs).collect())
    target = {r["source"]: r["target"] for r in plan}
    half, longest = Counter(), max(r["words"] for r in mixed)
    for r in mixed:
        half[r["source"]] += r["words"]
        if sum(half.values()) * 2 > sum(target.values()):
            break
    assert all(abs(half[s] - t / 2) <= 2 * longest for s, t in target.items())


def plain_audit(rows: list[tuple], labels: dict[int, tuple[int, int]]) -> dict[tuple, tuple]:
    smallest: dict[str, int] = {}
    for i, text, _, _ in rows:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))

    def failed(row) -> set[str]:
        i, text, _, _ = row
        text = text or ""
        words = re.findall(WORD, text)
        checks = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and smallest[text] < i,
        }
        return {k for k, v in checks.items() if v}

    out, shapley = {}, Counter()
    for part in {r[3] or "" for r in rows}:
        own = [(failed(r), *labels.get(r[0], (0, 0))) for r in rows if (r[3] or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                shapley[part, f] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in d[0] for d in own) - len(gone), sum(d[0] == {f} for d in own),
                    sum(d[1] for d in gone), sum(d[2] for d in gone),
                )
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_filter_audit(spark, docs, rows):
    rnd = random.Random(4)
    labels = {i: (rnd.randint(0, 1), rnd.randint(0, 1)) for i in range(0, 520, 2)}
    table = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(None, 1, 1)], "doc_id bigint, quality int, toxic int")
    filters = filter_audit.text_filters()
    patterns = filter_audit.failure_patterns(docs, table, filters)
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit_orders(patterns, 5).collect()}
    assert got == plain_audit(rows, labels)
    empty = filter_audit.failure_patterns(docs.limit(0), table, filters)
    assert filter_audit.audit_orders(empty, 5).count() == 0


def test_shares_of_any_removal_table_are_shapley_values():
    rnd = random.Random(8)
    for n in (2, 3, 5):
        removed = [0] + [rnd.randint(0, 99) for _ in range((1 << n) - 1)]
        plain = [0] * n
        for order in permutations(range(n)):
            before = 0
            for i in order:
                plain[i] += removed[before | 1 << i] - removed[before]
                before |= 1 << i
        assert [sum(c * v for c, v in zip(row, removed, strict=True)) for row in filter_audit.shapley_coefficients(n)] == plain
