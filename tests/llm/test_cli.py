"""End-to-end CLI tests that chain commands through their outputs. All pages are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from ledgersieve.llm import queries
from ledgersieve.llm.cli import main
from tests.llm.texts import by_id, generate_text


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, input_table: str, *options: object):
        main(
            [command, *map(str, (tmp_path / input_table, tmp_path / command, *options))]
        )
        return spark.read.parquet(str(tmp_path / command))

    return run_command


def test_pipeline_from_html_to_tokens(spark, tmp_path, run):
    first = generate_text(1, 80)
    second = f"{generate_text(2, 80)} Released under the MIT License."
    texts = [first, first, f"{first} {second}"]
    pages = [
        (n, f"<nav>Home</nav><p>{text}", "xx", "web") for n, text in enumerate(texts)
    ]
    schema = "doc_id long, html string, lang string, source string"
    spark.createDataFrame(pages, schema).write.parquet(str(tmp_path / "pages"))
    bpe_args = "--tokenizer", queries.tokenizer_file("byte_bpe_50k.json")

    run("extract", "pages")
    run("identify", "extract", "--labelled", tmp_path / "extract")
    run("drop-copies", "identify")
    run("cut-repeats", "drop-copies", "--window", 20)
    run("scan-licenses", "cut-repeats")
    run("mix", "scan-licenses", "--weights", '{"web": 1}', "--budget", 2)
    run(
        "count-tokens",
        "mix",
        "--tokenizer",
        queries.tokenizer_file(queries.PIECES_FILE),
    )
    run("encode", "count-tokens", *bpe_args)
    rows = by_id(run("decode", "encode", *bpe_args))

    actual = [(row["doc_id"], row["decoded"], row["license"]) for row in rows]
    assert actual == [(0, first, None)] * 2 + [(2, second, "MIT")] * 2
    assert all(row["lang_pred"] == "xx" and row["n_tokens"] >= 80 for row in rows)
    with pytest.raises(AnalysisException, match="already exists"):
        run("extract", "pages")


def test_persisted_index_matches_exact_search(spark, tmp_path, run):
    vectors_df = spark.range(1, 30).selectExpr(
        "id AS vec_id", "array(id * id, 1D) AS embedding"
    )
    vectors_df.write.parquet(str(tmp_path / "points"))
    query_args = "--queries", tmp_path / "points", "--k", 2
    exact = sorted(
        run("top-k", "points", *query_args, "--metric", "euclidean").collect()
    )
    run("index", "points")
    assert (
        sorted(run("nearest", "index", *query_args).collect()) == exact
        and len(exact) == 58
    )


def test_run_detection_chat_formatting_and_alignment_commands(spark, tmp_path, run):
    df = spark.sql(
        "SELECT 1 AS conv_id, 0 AS turn, 'user' AS role, repeat('go ', 6) AS text"
    )
    df.write.parquet(str(tmp_path / "turns"))
    tokenizer_args = "--a", queries.tokenizer_file(queries.BYTES_FILE)
    tokenizer_args += "--b", queries.tokenizer_file(queries.PIECES_FILE)
    assert run("find-runs", "turns").first().collapsed == "go "
    chats_df = run("format-chats", "turns", "--template", "chatml")
    assert chats_df.first().formatted.startswith("<|im_start|>user\ngo")
    assert run("align", "turns", *tokenizer_args).first().n_groups == 7
    assert sorted(
        row["count"] for row in run("pair-tokens", "turns", *tokenizer_args).collect()
    ) == [1, 6]
