"""Check that the package's README example and CLI work as documented."""

from __future__ import annotations

import re
import runpy
from pathlib import Path

from tablewright import cli, llm


def test_readme_example_runs(spark, odd_corpus_dir):
    [example] = re.findall(
        r"```python\n(.*?)```",
        Path(llm.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )
    namespace = {"spark": spark}
    exec(example.replace("hdfs:///data", odd_corpus_dir), namespace)
    assert min(row.n_tokens for row in namespace["encoded"].collect()) > 0


def test_job_runs_from_cli(spark, odd_corpus_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)
    monkeypatch.setattr(
        "sys.argv", ["llm", "run", "benchmark_leaks", "--data", odd_corpus_dir]
    )
    runpy.run_module("tablewright.llm", run_name="__main__")
    assert "contaminated" in capsys.readouterr().out
