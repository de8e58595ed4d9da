from __future__ import annotations

import re
from pathlib import Path

import keyloom


def test_readme_example_prints_documented_output(spark, monkeypatch, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    code, expected = re.search(
        r"```python\n(.*?)```\s*```text\n(.*?)```", readme, re.S
    ).groups()
    monkeypatch.setattr(keyloom, "build_session", lambda: spark)
    exec(code, {})
    assert capsys.readouterr().out.strip() == expected.strip()
