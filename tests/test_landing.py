import datetime as dt

from payloads import fred_body
from statvault.sources import landing


def test_read_landed_responses_and_files(spark, tmp_path):
    # Made-up landing tree for the test.
    target = tmp_path / "landing" / "fred" / "norland" / "PolicyRate"
    target.mkdir(parents=True)
    (target / "20240305T101500_ab12.json").write_text(fred_body([("2024-02-01", "5.33")]))
    (target / "20240405T101500_cd34.json").write_text("{truncated")
    csv_dir = tmp_path / "downloads"
    csv_dir.mkdir()
    (csv_dir / "series.csv").write_text('"Title","x"\n"2024 JAN","1"\n')
    rows = landing.read_landed_responses(spark, str(tmp_path / "landing")).collect()
    assert sorted((r["source"], r["country"], r["indicator"], r["load_at"]) for r in rows) == [
        ("fred", "norland", "PolicyRate", dt.datetime(2024, 3, 5, 10, 15)),
        ("fred", "norland", "PolicyRate", dt.datetime(2024, 4, 5, 10, 15))]
    assert len({r["response_id"] for r in rows}) == 2
    csv = landing.read_period_csv_files(spark, str(csv_dir)).collect()
    assert csv[0]["content"].startswith('"Title"')
    listing = landing.list_landed_files(spark, str(tmp_path)).collect()
    assert sorted(r["length"] for r in listing)[0] > 0 and len(listing) == 3
