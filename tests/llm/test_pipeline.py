"""Test the corpus pipeline stage by stage and end to end. The toxic examples are synthetic."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import replace_words, generate_words, table
from tests.llm.test_packing import reference_chunks
from tests.support import bag, data_folder
from tillbook.llm.queries import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts, labels, benchmark_items):
    rows = [(n, text, "en", None, text and len(text)) for n, text in texts.items()]
    table(spark, SCHEMA, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean = {n: generate_words(n, 90 + n % 9) for n in range(80)}
    toxic = {
        n: [*generate_words(n, 90 + n % 5), "you", "stupid", "idiot"]
        for n in range(100, 130)
    }
    benchmark_item = generate_words("item", 20)
    unique_words = generate_words("own", 70)
    injected = {
        200: clean[0],
        201: replace_words(clean[1], 40),
        202: unique_words + clean[2][:60],
        203: generate_words("host", 70) + benchmark_item,
    }
    texts = {n: " ".join(words) for n, words in (clean | toxic | injected).items()} | {
        300: None
    }
    labels = [(n, int(n in toxic)) for n in clean | toxic]
    data_dir = write_corpus(
        spark, tmp_path, texts, labels, [(0, " ".join(benchmark_item))]
    )

    docs_df = input_df = read_table(spark, data_dir, "documents")
    removed_by_stage = [set(toxic), {200, 201}, set(), {203}]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_by_stage, strict=True
    ):
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        texts = {n: text for n, text in texts.items() if n not in removed_ids}
        if name == "substring_dedup":
            texts[202] = " ".join(unique_words) + " "
        assert docs_df.dtypes == input_df.dtypes
        assert bag(docs_df) == {
            (n, t, "en", None, t and len(t)): 1 for n, t in texts.items()
        }

    packed = bag(corpus_pipeline.run(spark, data_dir), "doc_id", "length")
    assert packed == {
        (n, len(ids)): 1 for n, _, _, ids in reference_chunks(texts.items(), 4_096)
    }


def test_pipeline_retains_most_sample_documents_without_duplicates(spark):
    data_dir = data_folder("sf0.001")
    docs_df = read_table(spark, data_dir, "documents")
    retained_df = docs_df.join(
        corpus_pipeline.run(spark, data_dir), "doc_id", "left_semi"
    )
    row_count, distinct_count = retained_df.agg(
        F.count("*"), F.count_distinct("text")
    ).first()
    assert 0.7 * docs_df.count() < row_count == distinct_count


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, [], [])).collect()
        == []
    )
