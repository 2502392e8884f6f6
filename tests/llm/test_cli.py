"""Tests that CLI commands read a table, forward options to the operator and write its result."""

from __future__ import annotations

import inspect
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from clickloom.llm import cli
from tests.llm.made_up import documents

ROWS = [(1, "Hello world", "en", "a=b", 11), (2, "Good night", "en", "web", 10)]

COMMAND_LINES = (
    *(
        "secrets",
        "licenses",
        "fingerprints",
        "drop-near-duplicates",
        "tokens --ranks r",
    ),
    *(
        "exact-duplicates --index i",
        "drop-boilerplate --min-texts 2",
        "toxicity --labels l",
    ),
    *("languages --pages p", "mix --weight web=2 --budget 0.5 --max-epochs 2"),
)


@pytest.fixture
def run(spark, tmp_path):
    documents(spark, ROWS).write.parquet(f"{tmp_path}/docs")

    def run_command(*arguments: str) -> list:
        cli.main(
            [*arguments, "--docs", f"{tmp_path}/docs", "--output", f"{tmp_path}/result"]
        )
        return spark.read.parquet(f"{tmp_path}/result").collect()

    return run_command


@pytest.mark.parametrize("line", COMMAND_LINES)
def test_options_match_operator_signature(line):
    options = vars(
        cli._build_parser().parse_args(f"{line} --docs d --output o".split())
    )
    operator, *_ = map(options.pop, ("run", "master", "output"))
    assert inspect.signature(operator).bind(**options).arguments == options


def test_writes_tokens_and_does_not_overwrite_output(run):
    assert dict(run("tokens"))[1] == [15496, 995]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("secrets")


def test_mix_reallocates_budget_of_zero_weight_source(run):
    assert Counter(row.doc_id for row in run("mix", "--weight", "a=b=0")) == {2: 2}
