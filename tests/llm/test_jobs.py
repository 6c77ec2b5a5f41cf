"""Test the corpus jobs through the CLI, passing each job's output to the next."""

import json

from basketwood import cli
from basketwood.llm import queries
from basketwood.llm.jobs import JOBS
from basketwood.sources.tables import table_path


def test_jobs_can_be_chained(spark, small_tables, tmp_path, capsys):
    def run_job(job, source, *options):
        cli.main(
            [job, "--source", source, "--output", str(tmp_path / job), *options], JOBS
        )
        return json.loads(capsys.readouterr().out)

    steps = {
        "identify-languages": [],
        "score-quality": ["--labels", table_path(small_tables, "labels")],
        "decontaminate": ["--benchmark", table_path(small_tables, "benchmark")],
        "drop-near-duplicates": ["--threshold", "0.9"],
        "mask-secrets": [],
        "remove-repeats": ["--min-words", "50"],
    }
    source = table_path(small_tables, "documents")
    n_rows = [spark.read.parquet(source).count()]
    for job, options in steps.items():
        report = run_job(job, source, *options)
        source = f"{report['folder']}/documents"
        n_rows.append(report["rows"])
    assert (
        n_rows[0]
        == n_rows[1]
        == n_rows[2]
        > n_rows[3]
        > n_rows[4]
        == n_rows[5]
        == n_rows[6]
    )

    vocab_args = ("--vocabulary", queries.tokenizer_path(queries.COUNTING_VOCABULARY))
    counts = run_job("count-tokens", source, *vocab_args)
    assert counts["n_tokens"] > counts["n_words"] > counts["rows"] == n_rows[-1]
    assert run_job("fingerprint", source)["rows"] == n_rows[-1]
    tokenizer_args = (
        "--tokenizer",
        queries.tokenizer_path(queries.PACKING_TOKENIZER),
        "--end-id",
        "2",
    )
    assert (
        run_job("pack-sequences", source, *tokenizer_args, "--capacity", "1000000")[
            "rows"
        ]
        == 1
    )
    assert (
        run_job("render-chats", table_path(small_tables, "conversations"))["rows"] > 0
    )
