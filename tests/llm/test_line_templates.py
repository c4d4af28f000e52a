from cohortlens.llm.line_templates import drop_recurring_lines, find_recurring_lines
from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, edge_case_rows, random_text


def test_removes_only_template_lines(spark, at_either_size):
    # The boilerplate and the names in it are synthetic.
    users = random_text(1, 6).split()
    pages = random_text(2, 6).split()
    rows = edge_case_rows()
    expected = [(*row, 0) for row in edge_case_rows()]
    for n in range(36):
        body_lines = [
            f"Posted by {random_text(10 + n, 7)}",
            "",
            f"{n} {n + 1}",
            f" {random_text(50 + n, 12)}\r",
        ]
        boilerplate = [
            f"Posted by {users[n % 6]} in {pages[n // 6]} with no comments yet",
            f"Page {n}  of 36\r",
        ]
        rows.append((n, "\n".join([boilerplate[0], *body_lines, boilerplate[1]])))
        expected.append((n, "\n".join(body_lines), 2))
    rows += [(None, "Page 1 of 2")] * 2
    expected += [(None, "", 1)] * 2

    docs = make_documents(spark, rows)
    cleaned = drop_recurring_lines(docs, count_as="dropped")
    assert cleaned.dtypes == [*docs.dtypes, ("dropped", "bigint")]
    assert_same_rows(cleaned.select("doc_id", "text", "dropped"), expected)


def test_counts_distinct_texts_and_masks_variable_fields(spark):
    rows = [(n, "A text that was copied") for n in range(9)]
    rows += [(10, "a chorus in one song\n" * 9)]
    rows += [(20 + n, f"only in four texts\n{random_text(n, 5)}") for n in range(4)]
    rows += [(30 + n, f"Sent from {random_text(n, 1)} at {n}pm") for n in range(5)]
    actual = find_recurring_lines(make_documents(spark, rows)).select(
        "doc_id", "line_number", "template"
    )
    assert_same_rows(actual, [(30 + n, 0, "Sent from <*> at <*>") for n in range(5)])


def make_near_duplicates(count: int) -> list[str]:
    """Generate variants of a four-paragraph article, each with a different word replaced."""
    words = "\n".join(random_text(700 + line, 30) for line in range(4)).split(" ")
    return [
        " ".join([*words[:pos], "edited", *words[pos + 1 :]])
        for pos in range(5, 5 + count)
    ]


def test_removes_boilerplate_but_preserves_near_duplicate_bodies(spark, at_either_size):
    bodies = make_near_duplicates(6) + [random_text(800 + n, 40) for n in range(24)]
    rows = [(n, f"{body}\nAll rights reserved") for n, body in enumerate(bodies)]
    cleaned = drop_recurring_lines(make_documents(spark, rows + rows[-1:] * 30))
    expected = list(enumerate(bodies))
    assert_same_rows(cleaned.select("doc_id", "text"), expected + expected[-1:] * 30)


def test_body_share_of_one_removes_all_recurring_lines(spark):
    rows = list(enumerate(make_near_duplicates(6)))
    cleaned = drop_recurring_lines(make_documents(spark, rows), body_share=1)
    edited_paragraphs = [(n, text.split("\n")[0]) for n, text in rows]
    assert_same_rows(cleaned.select("doc_id", "text"), edited_paragraphs)


def test_empty_table(spark):
    assert drop_recurring_lines(make_documents(spark, [])).count() == 0
