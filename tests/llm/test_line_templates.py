"""Lines that repeat a template go, the first holder keeps them, and all other text stays."""

from __future__ import annotations

from pitlane.llm.line_templates import drop_recurring_lines, recurring_lines, recurring_template_lines

NOTICE = "Page {} of the yearly report by {} and partners"


def made_up_documents() -> list[tuple]:
    """Invented documents: a notice with changing fields in twelve of them, a rare line in three."""
    rows = []
    for i in range(12):
        lines = [f"own text number of document {'abcdefghijkl'[i] * 3} goes on here {'mnopqrstuvwx'[i] * 4}"]
        lines.append(NOTICE.format(i, "ABCDEFGHIJKL"[i]))
        if i < 3:
            lines.append("a line found in three documents only")
        lines += ["Er.", ""]
        rows.append((i, "\n".join(lines), "clash"))
    rows.append((20, NOTICE.format(99, "Zed") + "\n", "clash"))
    return [*rows, (21, None, None), (22, "", "clash"), (None, "no id here at all", "clash")]


def test_templates_are_dropped_after_their_first_holder(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows + rows[5:6], "doc_id bigint, text string, dropped string").repartition(3)
    found = {r["row"]["doc_id"]: r["dropped"] for r in recurring_lines(docs).collect()}
    assert found == {0: [], **{i: [1] for i in range(1, 12)}, 20: [0], 21: None, 22: [], None: []}
    kept = drop_recurring_lines(docs)
    assert kept.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert 20 not in texts and texts[0] == rows[0][1] and texts[22] == "" and texts[21] is None
    assert texts[4] == "\n".join(x for i, x in enumerate(rows[4][1].split("\n")) if i != 1)
    assert kept.count() == len(rows)


def test_rare_lines_and_long_tokens_stay(spark):
    rows = [(i, "x" * 200_000 + f"{i}\nthe same line of text here", "") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, extra string")
    assert {r["text"] for r in drop_recurring_lines(docs).collect()} == {r[1] for r in rows}
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_copies_go_from_the_second_document_on(spark, tmp_path):
    """Invented lines: two in both documents, one of them in Chinese, and one that differs in a number."""
    rows = [
        (i, f"a line that two documents share\n\u4ECA\u5929\u5929\u6C14\u5F88\u597D\u3002\nEr.\nonly the number {i} differs in this line")
        for i in range(2)
    ]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = recurring_template_lines(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: r["dropped_lines"] for r in found} == {0: [], 1: [0, 1]}


def test_rows_of_numbers_and_other_wordings_stay(spark, tmp_path):
    """Invented lines of twelve documents: a row of numbers, a sentence with another name, a numbered footer."""
    names = [c * 4 for c in "abcdefghijkl"]
    rows = [
        (i, f"{i} {i + 7} {i * 3}\nthe old town of {names[i]} lies by the sea\nthis is page {i} of the yearly report")
        for i in range(12)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert all(0 not in r["dropped"] for r in recurring_lines(docs).collect())
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = recurring_template_lines(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: r["dropped_lines"] for r in found} == {0: [], **{i: [2] for i in range(1, 12)}}


def test_near_copies_leave_no_scraps(spark):
    """An invented text, the same with one changed line, and a short text of its own."""
    lines = [f"line {c} tells one more thing about the old harbour of {c * 3}" for c in "abcdefgh"]
    copy = [*lines[:4], "here one line was written anew by somebody", *lines[5:]]
    rows = [(1, "\n".join(lines)), (2, "\n".join(copy)), (3, "short but own")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = drop_recurring_lines(docs, min_copies=2, open_words=False, min_words=20)
    assert sorted(map(tuple, left.collect())) == [rows[0], rows[2]]
    kept = drop_recurring_lines(docs, min_copies=2, open_words=False)
    assert {r["doc_id"]: r["text"] for r in kept.collect()}[2] == copy[4]


def test_templates_with_open_words_lose_only_known_wordings(spark, tmp_path):
    """An invented footer of twelve documents by eleven people: one of them wrote two, which differ in the number."""
    names = ["Abel", *[c * 4 for c in "bcdefghijk"], "Abel"]
    rows = [(i, f"page {i} of the yearly report by {name} and partners") for i, name in enumerate(names)]
    rows += [(20 + i, f"only {i} letters came to the old house") for i in range(2)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = recurring_template_lines(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: r["dropped_lines"] for r in found} == {i: [0] if i == 11 else [] for i, _ in rows}
