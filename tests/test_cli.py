"""End-to-end CLI tests, from file ingestion to query output."""

from uuid import uuid4

import pytest

from pricetrail import cli
from pricetrail.models.queries import product_price_history
from tests.building import CSV_HEADER, make_observation, write_inputs
from tests.odd_tables import CARD_TEMPLATE


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda: spark)

    def run_cli(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


def test_loaded_feed_can_be_queried_and_published(spark, run, tmp_path):
    (feed_dir := tmp_path / "feed").mkdir()
    (feed_dir / "a.csv").write_text(
        f"{CSV_HEADER}\nA,a,c,9,,,,2024-01-01\nA,a,c,7.5,,,,2024-01-02\n"
    )
    assert "rows_stored=2" in run("load", feed_dir, tmp_path)
    assert "kept" in run("load", feed_dir, tmp_path, "--if-missing")
    assert "$1.50" in run("run", "dashboard_kpis", tmp_path)
    assert "PRICE_DROP" in run(
        "sql", tmp_path, "SELECT price_trend FROM product_price_history"
    )
    run("run", "product_catalog", tmp_path, "--save", tmp_path / "saved")
    assert spark.read.parquet(f"{tmp_path}/saved").count() == 1

    database = f"shop_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/catalog'")
    run("publish", tmp_path, database)
    assert spark.table(f"{database}.product_price_history").count() == 2
    (feed_dir / "untimed.csv").write_text(f"{CSV_HEADER}\nA,a,c,7,,,,pending")
    for day, command in enumerate(["load", "refresh"], start=3):
        assert "feed was not found" in run(
            command, tmp_path / "absent", tmp_path, status=1
        )
        assert spark.table(f"{database}.product_price_history").count() == day - 1
        (feed_dir / f"{day}.csv").write_text(f"{CSV_HEADER}\nA,a,c,7,,,,2024-01-0{day}")
        run(command, feed_dir, tmp_path)
        for view in ("stg_products", "product_price_history"):
            assert spark.table(f"{database}.{view}").count() == day


def test_reports_read_data_ingested_by_watch(run, tmp_path):
    (feed_dir := tmp_path / "feed").mkdir()
    for day, price in ((2, 7.5), (1, 9)):
        (feed_dir / f"{day}.csv").write_text(
            f"{CSV_HEADER}\nA,a b,c,{price},,,,2024-01-0{day}"
        )
        run("watch", feed_dir, tmp_path)
    assert "$1.50" in run("run", "dashboard_kpis", tmp_path)
    assert "-1.5" in run(
        "sql", tmp_path, "SELECT min(price_change) FROM product_price_history"
    )
    for query in ("product_catalog", "product_picker_options"):
        assert "a b" in run("run", query, tmp_path)
    series = run("series", tmp_path, "a b", "unknown")
    assert 0 < series.index("2024-01-01") < series.index("2024-01-02")


def test_report_and_expire_after_intake(run, tmp_path):
    (feed_dir := tmp_path / "feed").mkdir()
    (feed_dir / "a.csv").write_text(
        f"{CSV_HEADER}\nKET--0001,Kettle,Kettles,4.5,,,,2024-01-03"
    )
    rows = [make_observation(1, 20.0), make_observation(2, 6.0)]
    data_dir = write_inputs(
        tmp_path, raw_products=rows, product_updates=[], scraped_listings=[]
    )
    assert "listings" in run("intake", feed_dir, data_dir)
    assert "$7.75" in run("report", "dashboard_kpis", data_dir)
    assert "live_rows=2, archived_rows=1" in run("expire", data_dir, "--days", 2)
    for command in ("report", "run"):
        assert "$1.50" in run(command, "dashboard_kpis", data_dir)


def test_search_respects_page_limit(run, tmp_path):
    # Synthetic result pages with one card each.
    pages = [
        {
            "page_id": page_no,
            "url": f"https://shop.example/s?k=red+mug&page={page_no}",
            "html": CARD_TEMPLATE.format(
                asin=f"MUG{page_no}", body='<h2 class="a-size-mini">Mug</h2>'
            ),
        }
        for page_no in (1, 2)
    ]
    output = run(
        "search", write_inputs(tmp_path, search_pages=pages), "red mug", "--pages", 1
    )
    assert "MUG1" in output and "MUG2" not in output


def test_list_shows_every_query_with_description(run):
    lines = run("list").splitlines()
    assert len(lines) == len(cli.discover_queries()) and all(
        line.endswith(".") for line in lines
    )


def test_user_errors_print_short_message(run, tmp_path):
    assert "no query nonsense" in run("run", "nonsense", tmp_path, status=1)
    assert "raw_products was not found" in run("run", "raw_sample", tmp_path, status=1)
    assert "keeps no tables" in run(
        "run", "raw_sample", tmp_path, "--output", tmp_path, status=1
    )
    assert "feed was not found" in run("refresh", tmp_path / "feed", tmp_path, status=1)
