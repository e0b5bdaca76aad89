"""Archives, shards, passages, licenses and secrets on small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random
import time
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitlane.llm import licenses, repeated_passages, secrets, shards, warc
from pitlane.llm.text_blocks import texts_of


def made_up_pages() -> list[tuple]:
    """Invented pages: copies, short payloads, nulls, and one that looks like a record itself."""
    long = "<p>é some page text</p>" * 9
    fake = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello" * 3
    return [
        (5, "http://www.b.example/x?q=1", long), (3, "https://b.example/x?q=1", long), (9, None, long),
        (1, "http://a.example/", "short"), (2, "http://a.example/", "short"), (4, "http://a.b.example", None),
        (6, "bad\r\nX-Header: 1", fake), (7, "http://[bad", ""), (8, "http://b.example/x?q=1", fake),
    ]


def test_archives_round_trip(spark, scratch_dir):
    rows = made_up_pages()
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3), scratch_dir + "/w")
    got = {r["page_id"]: r for r in warc.capture_history(spark, scratch_dir + "/w").collect()}
    assert len(got) == len(rows)
    for page, url, html in rows:
        payload = (html or "").encode()
        equal = min(p for p, _, h in rows if (h or "").encode() == payload)
        revisit = len(payload) >= 100 and equal != page
        row = got[page]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", equal) if revisit else ("response", None))
        assert row["url"] == (None if url is None else url.replace("\r\n", " "))


def test_histories_are_in_global_order_and_empty_tables_work(spark, scratch_dir):
    rows = [(i, f"http://h{i % 3}.example/{i % 7}", f"page {i}") for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archives(pages.repartition(5), scratch_dir + "/w")
    got = [(r["url_key"], r["captured_at"], r["page_id"]) for r in warc.capture_history(spark, scratch_dir + "/w").collect()]
    assert len(got) == 300 and got == sorted(got)
    warc.write_archives(pages.limit(0), scratch_dir + "/none")
    assert warc.capture_history(spark, scratch_dir + "/none").count() == 0


@pytest.mark.parametrize("k", range(8))
def test_loser_tree_merges_runs(k):
    rnd = random.Random(k)
    runs = [sorted((rnd.choice("abc"), "", rnd.randrange(9), "", "", None, 0, "", str(i), n) for n in range(rnd.randrange(7)))
            for i in range(k)]
    runs = [sorted(r, key=warc._order) for r in runs]
    assert list(warc.merge_runs(runs)) == sorted((x for r in runs for x in r), key=warc._order)


def test_records_are_standard_members(spark, scratch_dir):
    warc.write_archives(spark.createDataFrame([(1, "http://a.example", "x")], "page_id bigint, url string, html string"), scratch_dir + "/w")
    content = b"".join(
        gzip.decompress(r["content"]) for r in spark.read.format("binaryFile").load(scratch_dir + "/w/*.gz").collect()
    )
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and content.endswith(b"\r\n\r\nx\r\n\r\n")


def test_shards(spark, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_BUCKET", 20)
    texts = [None, "", "é", "same", "same"]
    rows = [(i, texts[i % 5]) for i in range(2000)] + [(None, "x"), (None, "x"), (7, "é")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    tree = shards.balanced_tree()
    grown = shards.place(shards.with_new_shard(tree, 16), F.col("key"))
    out = shards.assign_shards(docs, tree).withColumn("grown", grown).collect()
    assert len(out) == len(rows)
    for s in range(16):
        own = [r for r in out if r["shard"] == s]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert 70 < len(own) < 190
    moved = [r for r in out if r["grown"] != r["shard"]]
    assert {r["grown"] for r in moved} == {16} and 60 < len(moved) < 190
    for r in out:
        if r["id"] is not None and r["id"] != 7:
            text = (texts[r["id"] % 5] or "").encode()
            assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
    assert shards.assign_shards(docs.limit(0), tree).count() == 0


def test_written_shards_equal_the_assigned_ones(spark, scratch_dir):
    rows = [(i if i % 5 else None, f"text {i}", i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key bigint")
    tree = shards.balanced_tree()
    shards.write_shards(docs, tree, scratch_dir + "/shards", files_per_shard=2)
    written = spark.read.parquet(scratch_dir + "/shards")
    assert written.drop("shard").exceptAll(docs).isEmpty() and written.count() == len(rows)
    count = lambda df: {r["shard"]: r["count"] for r in df.groupBy("shard").count().collect()}
    assert count(written) == count(shards.assign_shards(docs, tree))
    with pytest.raises(ValueError, match="shard"):
        shards.write_shards(written, tree, scratch_dir + "/again", files_per_shard=2)


def test_weights_move_rows_only_into_the_subtree_that_grew(spark):
    leaf = lambda s, w=1.0: shards.Node(f"shard {s}", shard=s, own_weight=w)
    tree = lambda w: shards.Node("root", (shards.Node("a", (leaf(0), leaf(1))), shards.Node("b", (leaf(2, w), leaf(3)))))
    keys = spark.range(20_000).select(F.xxhash64("id").alias("key"))
    moves = keys.select(shards.place(tree(1.0), F.col("key")).alias("was"), shards.place(tree(3.0), F.col("key")).alias("now"))
    counts = {(r["was"], r["now"]): r["count"] for r in moves.groupBy("was", "now").count().collect()}
    assert all(w == n or n in (2, 3) for w, n in counts)
    assert (2, 3) not in counts
    assert abs(sum(c for (_, n), c in counts.items() if n == 2) - 10_000) < 500


PASSAGE = (
    "Seven grey boats left the old harbour early. Nobody on the long pier waved at them. The wind turned twice before "
    "the first bell rang. By noon only two sails were still in sight. The keeper wrote their names in his book."
)


def test_repeated_passages(spark):
    other = "Ünrelated words stand here with nothing in common {} at all."
    rows = [
        (1, f"{other.format('one')} and so {PASSAGE} More follows in this text here.", "clash"),
        (2, f"Fragment before it {PASSAGE} {other.format('two')}", "clash"),
        (3, PASSAGE.upper().replace(". ", ".\n"), "clash"),
        (4, f"{other.format('four')}\n{PASSAGE}\n{PASSAGE}", "clash"),
        (5, "The wind turned twice before the first bell rang. Other things are new here today.", "clash"),
        (6, None, None), (7, "", "clash"), (None, PASSAGE, "clash"), (8, "word " * 3000, "clash"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, cuts string").repartition(3)
    spans = repeated_passages.repeated_passages(docs)
    found = {(r["id"], r["start"], r["end"]): r["kept_in"] for r in spans.collect()}
    texts = {r[0]: r[1] for r in rows}
    assert {k[0] for k in found} == {2, 3, 4} and set(found.values()) == {1}
    for i, a, b in found:
        assert texts[i][a:b].lower().startswith(("seven grey", "nobody on")) and texts[i][a:b].lower().endswith("book")
    left = repeated_passages.remove_passages(docs, spans)
    assert left.columns == docs.columns and left.count() == len(rows)
    after = {r["doc_id"]: r["text"] for r in left.collect()}
    assert after[1] == texts[1] and after[5] == texts[5] and after[6] is None
    assert other.format("two") in after[2] and "keeper" not in after[2]
    assert repeated_passages.repeated_passages(docs.limit(0)).count() == 0


def test_passages_are_found_to_the_word_inside_sentences_and_without_spaces(spark):
    """Invented texts: a passage without marks inside sentences, one in Chinese characters, a repeated sentence."""
    rnd = random.Random(4)
    plain = " ".join(f"w{rnd.randrange(10**6)}" for _ in range(40))
    chinese = "".join(chr(rnd.randrange(0x4E00, 0x9FA5)) for _ in range(80))
    sentence = "The slow ferry crosses at nine each day. "
    texts = [
        f"It began when {plain} and ended", f"Others said {plain} too",
        f"\u6211{chinese}\u4F60", f"\u4ED6\u4EEC{chinese}\u5979\u4EEC", chinese[:40], sentence * 20,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    spans = {(r["id"], r["kept_in"]): texts[r["id"]][r["start"] : r["end"]] for r in repeated_passages.repeated_passages(docs).collect()}
    assert spans.pop((5, 5)) in sentence * 20 and spans == {(1, 0): plain, (3, 2): chinese}


def test_similar_licenses_keep_their_names(spark):
    """Notices in invented surroundings."""
    header = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
        "published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version."
    )
    isc = (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    )
    cases = {
        "The tool was released under the GPL license last year": ["GPL"],
        "This work is licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
        "Licensed under CC BY-ND 4.0": ["CC-BY-ND-4.0"],
        "Released under the Harbour License, 4 boats": [],
        header.format("General"): ["GPL-3.0"],
        header.format("Affero General"): ["AGPL-3.0"],
        f"Copyright 2020 Somebody\n\n{isc}": ["ISC"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id bigint, text string")
    rows = licenses.scan_licenses(docs).collect()
    assert {r["row"]["text"]: [m["license"] for m in r["found"]["matches"]] for r in rows} == cases


def test_many_licenses_in_one_text_take_linear_time():
    index = licenses.build_index(licenses.NOTICES)

    def seconds(n: int) -> float:
        text = texts_of(pa.array(["All rights reserved. " * n]))
        began = time.process_time()
        assert len(licenses.scan_block(text, index)) == n
        return time.process_time() - began

    seconds(1000)
    assert seconds(100_000) < 25 * max(seconds(10_000), 0.05)


def test_licenses(spark):
    apache = "licensed UNDER the Apache License, Version 2.0"
    rows = [
        (1, f"ééé intro words.\n{apache}. All rights reserved.", "clash"),
        (2, "This work is licensed under the GNU General Public License, version 3.", "clash"),
        (3, "Licensed under CC BY-NC 4.0 and released under the new MIT License", "clash"),
        (4, "The license of this text is under discussion. All rights", "clash"), (5, None, None), (6, "", "clash"),
        (7, "All rights reserved " * 2000, "clash"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, found string").repartition(2)
    out = {r["row"]["doc_id"]: r["found"]["matches"] for r in licenses.scan_licenses(docs).collect()}
    names = {i: [m["license"] for m in ms] for i, ms in out.items()}
    assert names[1] == ["Apache-2.0", "All-rights-reserved"] and names[2] == ["GPL-3.0"]
    assert names[3] == ["CC-BY-NC-4.0", "MIT"] and names[4] == names[5] == names[6] == []
    assert len(names[7]) == 2000
    span = out[1][0]
    assert rows[0][1][span["start"] : span["end"]] == apache and span["coverage"] == 1.0
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def made_up_findings(n: int, seed: int) -> list[tuple]:
    """Invented texts with random strings posing as credentials, card numbers, hashes and long words."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        token = "".join(rnd.choice("0123456789abcdef") for _ in range(rnd.choice([18, 32, 40])))
        number, word = "".join(rnd.choice("0123456789") for _ in range(16)), "".join(rnd.choice("aeioutnrs") for _ in range(19))
        word = word.upper() if i % 8 == 3 else word
        kind = i % 4
        text = [f"set password={token} now", f'token = "{token}" is it', f"paid with {number} today", f"the {word} said"][kind]
        rows.append((i, f"some words {text} and more words", "src", float(kind < 2)))
    return rows


def test_forest_on_held_out_findings(spark):
    columns = "doc_id bigint, text string, source string, truth double"
    train = spark.createDataFrame(made_up_findings(400, 1), columns)
    model = secrets.fit_forest(secrets.label_by_format(secrets.find_candidates(train)))
    held_out = spark.createDataFrame([*made_up_findings(400, 2), (900, None, None, 0.0), (901, "", "x", 0.0)], columns)
    kept = {r["id"] for r in secrets.remove_false_positives(secrets.find_candidates(held_out), model).collect()}
    truth = {r["doc_id"] for r in held_out.where("truth = 1").collect()}
    assert len(kept ^ truth) <= 8
    none = secrets.find_candidates(held_out.limit(0))
    assert secrets.fit_forest(secrets.label_by_format(none)) is None
    assert secrets.remove_false_positives(none, None).count() == 0


def test_short_and_odd_passwords_are_candidates_and_hashes_are_harmless(spark):
    """All passwords and hashes here are made up for the test."""
    texts = [
        'set password = "P@ssw0rd!Long#24" now', "DB_PASSWORD=aB3$x9!q, done", 'the "pwd": "k1tt3n$$" entry', "see commit " + "0a1b2c3d4e" * 4,
        "uuid 01234567-89ab-cdef-0123-456789abcdef here", "token=" + "0a1b2c3d4e" * 4,
    ]
    docs = spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    found = [(r["id"], r["value"], r["label"]) for r in secrets.label_by_format(secrets.find_candidates(docs)).collect()]
    assert sorted(found) == [
        (0, "P@ssw0rd!Long#24", 1.0), (1, "aB3$x9!q", 1.0), (2, "k1tt3n$$", 1.0), (3, "0a1b2c3d4e" * 4, 0.0),
        (4, "01234567-89ab-cdef-0123-456789abcdef", 0.0), (5, "0a1b2c3d4e" * 4, 1.0),
    ]


def test_passages_equal_a_plain_search(spark):
    """Invented texts that share passages: every word in a repeated run of 25 or more goes, and no other."""
    rnd = random.Random(7)
    word = lambda: f"w{rnd.randrange(10**7)}" + rnd.choice([" ", " ", " ", " ", " ", ", ", ". ", ".\n"])
    passages = [[word() for _ in range(n)] for n in (12, 24, 25, 40, 60, 150)]
    docs = []
    for _ in range(60):
        words = []
        for _ in range(rnd.randrange(1, 5)):
            words += [word() for _ in range(rnd.randrange(30))] + rnd.choice(passages)
        docs.append(words)
    seen, expected = set(), set()
    for i, words in enumerate(docs):
        for at in range(len(words) - 24):
            window = tuple(words[at : at + 25])
            if window in seen:
                expected |= {(i, at + k) for k in range(25)}
            seen.add(window)
    texts = ["".join(words) for words in docs]
    rows = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id bigint, text string").repartition(4)
    found = set()
    for r in repeated_passages.repeated_passages(rows).collect():
        first = len(texts[r["id"]][: r["start"]].split("w")) - 1
        found |= {(r["id"], first + k) for k in range(r["n_words"])}
    assert len(expected - found) <= len(expected) // 200 and found <= expected
