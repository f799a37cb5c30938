"""Documents are judged by the lines that are left; a notice is told from a text on its subject."""

from fleetlens.llm import line_rules


def test_documents_are_judged_by_what_is_left(spark):
    good = [f"Baker {k} sold {k + 7} loaves to street number {k + 90}." for k in range(5)]
    notices = [f"Copyright {1990 + k} by shop {k}." for k in range(5)]
    more = [f"Farmer {k} grew {k + 31} melons in field {k + 400}." for k in range(6)]
    texts = ["\n".join(good + notices), "\n".join(good + more + notices)]
    rows = line_rules.line_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.base_failed, r.kept_share > 0.6, r.kept) for r in rows] == [(False, True, False), (False, True, True)]
    assert [r.clean_text for r in rows] == ["\n".join(good), "\n".join(good + more)]


def test_a_line_on_a_notices_subject_passes():
    assert line_rules.line_passes("JavaScript functions are values, so a function can return another one.")
    assert line_rules.line_passes("Our oven bakes one cookie at a time. Subscribe.")
    assert not line_rules.line_passes("Please enable JavaScript to see this page.")
    assert not line_rules.line_passes("This site uses cookies. Read our privacy policy.")
