"""Check that the documentation stays in sync with the code."""

import re
from pathlib import Path

from tillroll.jobs import JOBS
from tillroll.streaming.catalog import LIVE_TABLES

ROOT = Path(__file__).parent.parent


def extract_documented_names(doc_path):
    return set(re.findall(r"`(\w+)`", (ROOT / doc_path).read_text()))


def test_every_job_and_live_table_is_documented():
    assert set(JOBS) <= extract_documented_names("docs/jobs.md")
    assert set(LIVE_TABLES) <= extract_documented_names("docs/operations.md")


def test_readme_examples_run(spark, messy_shop, capsys):
    examples = re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    )
    for example in examples:
        exec(example.replace("/data/raw", messy_shop), {"spark": spark})
    output = capsys.readouterr().out
    assert all(column in output for column in ("gross_profit", "failures", "retention"))
