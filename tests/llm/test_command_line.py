import pyarrow.parquet as pq
import pytest

from flagfall.llm.__main__ import main
from tests.builders import values
from tests.llm.corpus import make_documents_table


def test_cli_forwards_options_and_refuses_to_overwrite_output(spark, tmp_path, capsys):
    pq.write_table(
        make_documents_table(["far too short", None]), tmp_path / "documents.parquet"
    )
    command = [
        "quality-rules",
        "--input",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
    ]
    main([*command, "--ledger-dir", str(tmp_path / "ledger")])
    assert values(spark.read.parquet(str(tmp_path / "out")), "n_words", "kept") == [
        (0, False),
        (3, False),
    ]
    assert list((tmp_path / "ledger").rglob("_SUCCESS"))
    with pytest.raises(SystemExit):
        main(command)
    assert "exists already" in capsys.readouterr().err


def test_cli_reports_name_of_missing_table(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "neighbours",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
                "-k",
                "3",
            ]
        )
    assert "no table embeddings.parquet" in capsys.readouterr().err
