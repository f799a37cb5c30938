"""Line rules that look at punctuation, and boilerplate on long lines."""

from fleetlens.llm import line_rules

GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
    "permit persons to whom the Software is furnished to do so, subject to the following conditions:")


def test_menus_and_keyword_lists_fail():
    menu = "Home\nNews\n\nOur shop\nContact us\nHelp"
    assert line_rules.clean_text(f"A heading\nA line of text.\n{menu}\nAnother one.").split() == \
        "A heading A line of text. Another one.".split()
    assert line_rules.kept_share(menu) == (0, 0.0)
    assert not line_rules.line_passes("shoes, red shoes, boots, cheap boots, sandals, summer sale")
    assert not line_rules.line_passes("cheap shoes boots " * 20)
    assert line_rules.line_passes("a wrapped line of prose that goes on in the next line, without an end")


def test_long_lines_are_judged_by_their_sentences():
    assert len(GRANT) > 400 and not line_rules.line_passes(GRANT)
    assert line_rules.line_passes("The baker told us how the old oven works. " * 12 + "Then we ate a cookie.")
