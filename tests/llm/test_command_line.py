from cinemetry.llm.__main__ import main
from tests.llm.corpus import write_data_folder
from tests.support import create_arrow_table, collect_rows, read_stored_table


def test_cli_runs_named_query_and_writes_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cinemetry.llm.__main__.start_session", lambda _: spark)
    pages = create_arrow_table(
        "page_id bigint, url string", [(1, "https://example.net/fr/")]
    )
    main(
        [
            "url_verdicts",
            "--data",
            write_data_folder(tmp_path, pages, "pages"),
            "--output",
            str(tmp_path / "verdicts"),
        ]
    )
    assert collect_rows(
        read_stored_table(spark, tmp_path, "verdicts").select("page_id", "verdict")
    ) == [(1, "block")]
