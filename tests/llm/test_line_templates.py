"""Texts are made up for the tests."""

from feedline.llm import line_templates


def test_recurring_lines_stay_only_in_the_first_document(spark):
    own = lambda i: f"alpha{chr(97 + i)} beta{chr(97 + i)} gamma delta unique words here {chr(98 + i) * 3}"
    rows = [(i, f"{own(i)}\nPosted on 2024-01-{i + 10} by user{i} in news\nok then\n", "x") for i in range(8)]
    rows += [(20 + i, f"seen by {i} people at noon\n{own(i + 10)}", "x") for i in range(4)]
    rows += [(40, None, "x"), (41, "", "x"), (None, "Posted on 2023-05-05 by anna4 in news", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line_no string")
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs).collect()}
    assert len(got) == len(rows) and got[0].text == rows[0][1]
    for i in range(1, 8):
        assert got[i].text == f"{own(i)}\n" and got[i].dropped_line_count == 2
    assert all(got[i].text == text for i, text, _ in rows if i is not None and i >= 20)
    assert got[None].text == "" and got[40].text is None
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


def test_one_changed_word_keeps_the_template(spark):
    words = "this page is part of the open archive of letters".split()
    rows = [(i, " ".join([*words[:6], f"{chr(97 + i)}x", *words[7:]])) for i in range(6)]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.text for r in sorted(got)] == [rows[0][1]] + [""] * 5


def test_short_recurring_lines_go_too(spark):
    notices = "All rights reserved.\n\n \t\nMenu\r\nPage {0} of\n{0}\n2024\nsigned {1}"
    rows = [(i, notices.format(i + 10, chr(97 + i) * 3)) for i in range(6)]
    rows += [(20 + i, "All rights waived.") for i in range(4)]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].text == rows[0][1]
    for i in range(1, 6):
        assert got[i].text == f"\n \t\n{i + 10}\nsigned {chr(97 + i) * 3}" and got[i].dropped_line_count == 4
    assert all(got[20 + i].text == "All rights waived." for i in range(4))
