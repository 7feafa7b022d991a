"""Tests for the command-line interface of the corpus jobs."""

import json

import pytest

from tests.llm.corpora import generate_words, table
from tests.support import bag
from tillbook.llm.cli import main


def run(spark, capsys, job_name, data_dir):
    main([job_name, str(data_dir), f"{data_dir}/out"])
    return spark.read.parquet(*json.loads(capsys.readouterr().out)["result"])


def test_rerun_overwrites_output(spark, capsys, tmp_path):
    rows = [(n, " ".join(generate_words(n % 2, 30))) for n in range(3)]
    table(spark, "doc_id long, text string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for _ in range(2):
        clusters = run(spark, capsys, "near_duplicate_classes", tmp_path)
        assert bag(clusters) == {(0, 0, False): 1, (1, 1, False): 1, (2, 0, True): 1}


def test_writes_conversations_with_loss_spans(spark, capsys, tmp_path):
    # These turns are synthetic test data.
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    turns = table(spark, "conv_id long, turn int, role string, text string", rows)
    turns.write.parquet(f"{tmp_path}/conversations.parquet")
    (row,) = run(spark, capsys, "formatted_conversations", tmp_path).collect()
    assert row.text == "[INST]Hi[/INST][ANSWER]Hello</s>"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Hello"]


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        main(["read_table", "tables", "out"])
    assert "invalid choice" in capsys.readouterr().err
