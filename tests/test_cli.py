from datetime import date

import pyarrow.parquet as pq

from tests.building import append_input_files, make_quote_series
from tickframe import cli
from tickframe.settings import DigestSettings, SignalRules


def parse_query_options(*argv: str) -> dict:
    return cli.get_query_options(cli.build_parser().parse_args(argv))


def test_help_lists_every_query_as_a_command():
    usage = cli.build_parser().format_help()
    assert all(name in usage for name in cli.discover_queries())


def test_options_are_parsed_by_type_and_grouped_into_settings():
    options = parse_query_options(
        "daily_digest_job",
        "in",
        "--day",
        "2025-03-28",
        "--top-movers",
        "3",
        "--no-golden-cross",
    )
    assert options["day"] == date(2025, 3, 28)
    assert options["digest"] == DigestSettings(top_movers=3)
    assert options["rules"] == SignalRules(golden_cross=False)
    assert parse_query_options(
        "analytics_refresh_job", "in", "--tables", "daily_stats"
    )["tables"] == ["daily_stats"]


def test_command_saves_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda conf: spark)
    data_dir = append_input_files(
        tmp_path, stock_quotes=make_quote_series("ZQVA", [10, 12])
    )
    cli.main(
        [
            "daily_stats_job",
            data_dir,
            "--output-root",
            str(tmp_path / "lake"),
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert pq.read_table(tmp_path / "out")["avg_price"].to_pylist() == [11]
    assert (tmp_path / "lake/analytics/daily_stats/date=2025-03-03").is_dir()
