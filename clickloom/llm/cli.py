"""The corpus operators as commands, each from a Parquet table of documents to a new table."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.bpe import encode_documents, load_vocabulary
from clickloom.llm.exact_dedup import find_exact_duplicates
from clickloom.llm.fingerprints import fingerprint_documents
from clickloom.llm.language_id import identify_languages
from clickloom.llm.language_model import fit_language_model
from clickloom.llm.license_scan import scan_licenses
from clickloom.llm.line_dedup import drop_recurring_lines
from clickloom.llm.mixing import plan_mix
from clickloom.llm.near_dedup import drop_near_duplicates
from clickloom.llm.secret_scan import scan_secrets
from clickloom.llm.toxicity import detect_toxicity, label_documents
from clickloom.plans.reshape import literal_map
from clickloom.session import build_session


def _run_toxicity(docs: DataFrame, labels: str) -> DataFrame:
    return detect_toxicity(
        docs, label_documents(docs, docs.sparkSession.read.parquet(labels))
    )


def _run_language_id(docs: DataFrame, pages: str) -> DataFrame:
    return identify_languages(
        docs.sparkSession.read.parquet(pages), fit_language_model(docs)
    )


def _tokens(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    return encode_documents(docs, load_vocabulary(docs.sparkSession, ranks))


def _run_mix(
    docs: DataFrame,
    weight: Sequence[tuple[str, float]],
    budget: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    source_weight = F.coalesce(literal_map(dict(weight))[F.col("source")], F.lit(1.0))
    return plan_mix(docs, source_weight, budget, max_epochs).apply(docs)


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickloom.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable[..., DataFrame], help_text: str
    ) -> Callable:
        # Suppress unset options so the operator's own defaults apply.
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(run=run)
        subparser.add_argument(
            "--docs", required=True, help="Parquet table with doc_id and text"
        )
        subparser.add_argument(
            "--output", required=True, help="path of the new Parquet table"
        )
        return subparser.add_argument

    add_command("secrets", scan_secrets, "list the spans that hold credentials")
    add_command("licenses", scan_licenses, "list the license wordings in each document")
    add_command(
        "fingerprints", fingerprint_documents, "add a hash that ignores paragraph order"
    )
    add_command(
        "drop-near-duplicates",
        drop_near_duplicates,
        "keep one of each class of near copies",
    )

    add_option = add_command(
        "exact-duplicates", find_exact_duplicates, "group identical texts"
    )
    add_option(
        "--index", dest="folder", help="new folder in which to keep the hash index"
    )

    add_option = add_command(
        "drop-boilerplate", drop_recurring_lines, "remove recurring lines"
    )
    add_option(
        "--min-texts", type=int, help="different texts that make a template recurring"
    )

    add_option = add_command(
        "toxicity", _run_toxicity, "learn from labels and judge every document"
    )
    add_option("--labels", required=True, help="Parquet table with doc_id and toxic")

    add_option = add_command(
        "languages",
        _run_language_id,
        "learn the documents' languages and label web pages",
    )
    add_option(
        "--pages", required=True, help="Parquet table with page_id, url and html"
    )

    add_option = add_command("tokens", _tokens, "encode every text as token ids")
    add_option(
        "--ranks", help="rank file; by default the one in the folder $TOKENIZER_DIR"
    )

    add_option = add_command(
        "mix", _run_mix, "repeat and leave out documents to meet source weights"
    )
    add_option(
        "--weight",
        type=_parse_source_weight,
        action="append",
        required=True,
        help="source=weight; can be repeated, and other sources weigh 1",
    )
    add_option("--budget", type=float, help="size of the mix as a share of the corpus")
    add_option("--max-epochs", type=int, help="most times that a document is taken")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Fails if the output path already exists."""
    options = vars(_build_parser().parse_args(argv))
    master, run, docs, output = map(options.pop, ("master", "run", "docs", "output"))
    run(build_session(master).read.parquet(docs), **options).write.parquet(output)
