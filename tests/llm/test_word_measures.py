"""Quality measures, benchmark matches and SimHash groups against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pitlane.llm import decontamination, quality, simhash

VOCABULARY = ["the", "of", "Ab", "cd", "é", "日本語", "x1", "longerword", "#", "a|b", "$%", " ", "don't"]


def made_up_texts(seed: int, n: int) -> list[str | None]:
    """Random word salad for the tests, with odd texts in front."""
    rnd = random.Random(seed)
    texts: list[str | None] = [None, "", " ", "\n\n", "one", "a b", "the of " * 400, "x" * 5000, "A\x00b c", "\x1ca b"]
    for _ in range(n):
        words = [rnd.choice(VOCABULARY) for _ in range(rnd.choice([3, 25, 60]))]
        if rnd.random() < 0.4:
            words += words[: rnd.randint(1, 30)]
        texts.append("".join(w + rnd.choice([" ", " ", "\n", "\t ", ", "]) for w in words))
    return texts + texts[-5:]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return made_up_texts(7, 60)


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality string, found string").repartition(3)


def plain_quality(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_quality_measures(docs, texts):
    q = F.col("quality")
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = quality.quality_ledger(docs).select("row.doc_id", *[q[n] for n in fields], q["failures"]).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:6] == plain_quality(texts[row[0]]), texts[row[0]]
        assert (row[6] & 1 == 1) == (row[1] < 20)
        assert (row[6] & 2 == 2) == (100 * row[5] > 30 * row[1])


def test_rejected_documents_go_and_others_keep_their_columns(docs):
    kept = quality.keep_good_documents(docs, quality.BASE)
    assert kept.columns == docs.columns
    assert 0 < kept.count() < docs.count()
    assert quality.keep_good_documents(docs.limit(0)).count() == 0


def test_long_links_and_texts_without_spaces_are_kept(spark):
    """Invented texts: prose with an embedded image, Chinese paragraphs, and a text that is mostly one word."""
    prose = " ".join(f"word{i} of" for i in range(400))
    chinese = " ".join("".join(chr(0x4E00 + (i * 97 + k * 31) % 20000) for k in range(400)) for i in range(25))
    rows = [(0, f"{prose} data:image/png;base64,{'iVBORw0KGgo' * 120} {prose[:90]}"), (1, chinese), (2, prose[:300] + " " + "x" * 5000)]
    kept = quality.keep_good_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1]


def test_ablations_count_what_each_rule_rejects(docs):
    ledger = quality.quality_ledger(docs)
    failures = [r[0] for r in ledger.select("quality.failures").collect()]
    bits = {r.name: 1 << r.bit for r in quality.RULES}
    rows = quality.ablations(ledger).collect()
    assert {(r["policy"], r["rule"]) for r in rows} == {(p.name, r) for p in quality.POLICIES for r in p.rules}
    masks = {p.name: p.mask for p in quality.POLICIES}
    for r in rows:
        own = [f & masks[r["policy"]] for f in failures]
        assert r["failed"] == sum(1 for f in own if f & bits[r["rule"]])
        assert r["rejected_by_it_alone"] == sum(1 for f in own if f == bits[r["rule"]])


def plain_matches(text: str | None, items: list[tuple[str | None, str | None]]) -> tuple[int, int, list[str]]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for name, item in items:
        own = split(item)
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1 if own else 0):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                if name is not None:
                    found.add(name)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_matches(spark, docs, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    items = [(str(i), t) for i, t in enumerate(texts[11:40:3])]
    items += [("9", "é X1"), ("10", None), (None, "cd the"), ("11", "!!"), ("12", "absent words"), ("9", texts[12])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = F.col("found")
    rows = decontamination.match_benchmark(docs, benchmark).select("row.doc_id", found).collect()
    assert len(rows) == len(texts)
    for doc_id, got in rows:
        hit = sum(s["n_words"] for s in got["spans"])
        assert (got["n_words"], hit, got["items"]) == plain_matches(texts[doc_id], items), texts[doc_id]
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() < docs.count()
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_suffix_array_orders_suffixes():
    rnd = np.random.default_rng(3)
    for top in (1, 2, 5, 1 << 20):
        codes = rnd.integers(1, top + 1, 200)
        order = decontamination.suffix_array(codes, 13)
        cut = [tuple(codes[i : i + 13]) for i in order]
        assert sorted(order) == list(range(200))
        assert cut == sorted(cut)


def plain_fingerprint(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= max_bits and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_simhash_groups(docs, texts):
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r["id"]: r["fingerprint"] % (1 << 64) for r in rows} == prints
    assert {r["id"]: r["component"] for r in rows} == plain_groups(prints, 2)
    kept = simhash.keep_one_of_each_group(docs.union(docs.limit(9)))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(plain_groups(prints, 2).values()))
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_different_documents_with_one_id_or_none_stay(spark):
    texts = ["red boats sail far out at dawn", "nine old clocks strike in the hall", "no rain fell on the dry hills"]
    rows = [(7, texts[0]), (7, texts[1]), (8, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[0]), (7, texts[0])]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(7, texts[0]), (7, texts[1]), (None, texts[2])], key=str)


def made_up_fingerprints(n: int) -> dict[int, int]:
    """Chains of fingerprints, each one or two bits from the last, and some loners."""
    rnd = random.Random(5)
    values: list[int] = []
    while len(values) < n:
        value = rnd.getrandbits(64)
        for _ in range(rnd.choice([1, 1, 2, 40])):
            values.append(value)
            value ^= (1 << rnd.randrange(64)) | (1 << rnd.randrange(64))
    return dict(enumerate(dict.fromkeys(values)))


@pytest.mark.parametrize("large", [simhash.LARGE_BUCKET, 3])
@pytest.mark.parametrize("max_bits", [0, 2, 3])
def test_bucket_links_lose_no_connection(monkeypatch, large, max_bits):
    monkeypatch.setattr(simhash, "LARGE_BUCKET", large)
    values = made_up_fingerprints(200)
    array = np.array(list(values.values()), np.uint64)
    a, b = simhash.bucket_links(np.zeros(len(array), np.int64), array, max_bits)
    number = {v: i for i, v in values.items()}
    pairs = [(number[int(x)], number[int(y)]) for x, y in zip(a, b, strict=True)]
    group = {i: i for i in values}
    for _ in values:
        for x, y in pairs:
            group[x] = group[y] = min(group[x], group[y])
    assert group == plain_groups(values, max_bits)


def test_links_over_buckets_join_the_same_groups(spark):
    values = made_up_fingerprints(400)
    df = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values.values()], "fingerprint bigint")
    links = simhash.link_fingerprints(df).collect()
    number = {v: i for i, v in values.items()}
    group = {i: i for i in values}
    for _ in range(60):
        for r in links:
            x, y = number[r["a"] % (1 << 64)], number[r["b"] % (1 << 64)]
            group[x] = group[y] = min(group[x], group[y])
    assert group == plain_groups(values, 2)


def test_component_of_long_chain(spark):
    from pitlane.llm.components import connected_components

    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 100), (200, 201)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert {k: v for k, v in got.items() if k != v} == {**{i: 1 for i in range(2, 61)}, 201: 200}


def test_item_digest_is_of_sorted_ids(spark, tmp_path):
    sentence = "alpha beta gamma delta"
    spark.createDataFrame([(1, sentence), (2, None)], "doc_id bigint, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([(10, "Alpha, beta"), (9, "gamma"), (3, "z")], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    rows = {r["doc_id"]: r for r in decontamination.benchmark_contamination(spark, str(tmp_path)).collect()}
    assert (rows[1]["n_hit"], rows[1]["n_items"], rows[1]["contaminated"]) == (3, 2, True)
    assert rows[1]["items_sha256"] == hashlib.sha256(b"10,9").hexdigest()
    assert (rows[2]["n_words"], rows[2]["n_items"], rows[2]["contaminated"]) == (0, 0, False)
