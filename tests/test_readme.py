"""Test that the README's Python examples run as written."""

from __future__ import annotations

import re
from pathlib import Path

from tests.support import collect_tuples


def test_readme_examples_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tablewright.build_session", lambda: spark)
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "first.json").write_text('{"id": 1, "text": "two words"}')
    examples = re.findall(
        r"```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.DOTALL,
    )
    namespace = {}
    exec("\n".join(examples).replace("hdfs:///data", str(tmp_path)), namespace)
    assert sorted(collect_tuples(namespace["stock"].read())) == [
        (1, 2, "C3"),
        (3, 1, None),
    ]
    assert namespace["warehouse"].read("stock_rejects").count() == 2
    assert sorted(collect_tuples(namespace["history"].read())) == [
        (1, "two"),
        (1, "words"),
    ]
