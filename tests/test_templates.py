"""Templates learned from log messages, against a loop over all messages and templates."""

from __future__ import annotations

from collections import Counter

import pytest
from conftest import table_dir

from loglens.operators.parse import dedupe_lines, parse_logs
from loglens.operators.templates import ANY, message_templates
from loglens.plans import lines


def fixed_words(template):
    return sum(w != ANY for w in template)


def best_fit(tokens, templates):
    """The fitting template with most fixed words, then the first in code point order."""
    fitting = [t for t in templates if len(t) == len(tokens) and all(a in (ANY, b) for a, b in zip(t, tokens))]
    return min([*fitting, (ANY,) * len(tokens)], key=lambda t: (-fixed_words(t), " ".join(t)))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_every_message_counts_for_its_best_template(spark, folder):
    found = {tuple(r.template.split()): r.n for r in lines.learn_message_templates(spark, table_dir(folder)).collect()}
    parsed = parse_logs(dedupe_lines(lines.log_lines(spark, table_dir(folder))), on_malformed="keep")
    messages = [tuple(w for w in r.message.split(" ") if w) for r in parsed.where("message is not null").select("message").collect()]
    assert found == Counter(best_fit(m, found) for m in messages)
    assert all(n >= 10 for t, n in found.items() if fixed_words(t))
    assert sum(map(fixed_words, found)) > 0 or folder != "sf0.01"


def rows(spark, messages):
    """Made-up lines, each delivered twice."""
    lines_ = [("/srv/logs/h/svc.log", i, f"10:00:00.000 [t] INFO  l - {m}") for i, m in enumerate(messages)]
    return spark.createDataFrame(lines_ * 2, "source string, line_no bigint, value string")


def test_rare_statements_are_found_beside_frequent_ones(spark):
    messages = [f"job {i} done in {i % 7} ms" for i in range(2000)] + [f"disk {i} full on host {i % 5}" for i in range(12)]
    messages += [f"odd{i} words{i} only{i}" for i in range(30)] + [""] * 3 + ["<*> seen"] * 11 + ["rare words here"] * 9
    assert {r.template: r.n for r in message_templates(rows(spark, messages)).collect()} == {
        "job <*> done in <*> ms": 2000,
        "disk <*> full on host <*>": 12,
        "<*> <*> <*>": 39,
        "": 3,
        "<*> seen": 11,
    }


def test_no_lines_have_no_templates_and_settings_are_checked(spark):
    empty = spark.createDataFrame([], "source string, line_no bigint, value string")
    assert message_templates(empty).collect() == []
    with pytest.raises(ValueError, match="min_lines"):
        message_templates(empty, min_lines=0)


def test_a_template_whose_messages_prefer_another_one_goes(spark):
    """Made-up messages of which some fit two templates."""
    messages = ["get page one"] * 40 + [f"get page {i}" for i in range(9)] + [f"get file {i}" for i in range(25)]
    found = {tuple(r.template.split()): r.n for r in message_templates(rows(spark, messages)).collect()}
    assert found == Counter(best_fit(tuple(m.split()), found) for m in messages)
    assert all(n >= 10 for t, n in found.items() if fixed_words(t))
