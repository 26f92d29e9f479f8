"""End-to-end job tests covering outputs, reruns and failure handling."""

import csv
import gzip
import hashlib
import json
from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from starloom import cli
from starloom.domains.awards.procurement import (
    evaluate_procurement_gates,
    run_procurement,
)
from starloom.domains.crypto.snapshots import coin_star, exchange_star
from starloom.domains.energy.renewables import run_renewable_penetration
from starloom.domains.financials.cohort import run_filing_cohort
from starloom.domains.financials.feeds import extract_company_facts
from starloom.domains.games.queries import output_file_checksums
from starloom.domains.games.warehouse import WAREHOUSE as GAMES
from starloom.domains.hospitals.job import run_hospital_quality
from starloom.domains.markets.fx import run_conversion
from starloom.domains.media import dump
from starloom.domains.media.duckdb_sql import MEDIA_WAREHOUSE_LOAD
from starloom.domains.media.warehouse import load_from_files
from starloom.domains.portfolio.duckdb_sql import VERTICAL_COUNTS
from starloom.domains.portfolio.queries import all_verticals_run
from starloom.domains.portfolio.verticals import read_run_history, run_verticals
from starloom.domains.prescriptions.intake import ingest_yearly_files
from starloom.domains.vulnerabilities.job import run_vulnerability_priority
from starloom.plans.etl import EtlConfig, QualityGateError, run_csv_etl
from starloom.plans.snapshot import SnapshotJob
from starloom.sources.manifest import verify_table
from tests.compare import assert_matches_sql, collect_by_key, collect_sorted_rows

AS_OF = date(2025, 7, 1)
LOADED_TITLES_SQL = f"SELECT tconst FROM ({MEDIA_WAREHOUSE_LOAD})"


def run_log(output_dir):
    return json.loads(Path(output_dir, "run_log.json").read_text())


def read_csv_rows(directory):
    rows = []
    for path in directory.glob("*.csv"):
        with path.open(newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_procurement_writes_all_tables_and_overwrites_on_rerun(sample, tmp_path):
    awards_df = sample("awards")
    full_counts = run_procurement(awards_df, tmp_path, AS_OF).row_counts
    contracts_df = awards_df.where("award_type IN ('A', 'B', 'C', 'D')")
    assert (
        full_counts["fact_awards"]
        == len(read_csv_rows(tmp_path / "cleaned_awards"))
        == contracts_df.count()
    )
    assert len(full_counts) == 11 and all(full_counts.values())

    fy2020_counts = run_procurement(
        awards_df, tmp_path, AS_OF, fiscal_year=2020
    ).row_counts
    fact_rows = read_csv_rows(tmp_path / "fact_awards")
    assert len(fact_rows) == fy2020_counts["fact_awards"] < full_counts["fact_awards"]
    assert {row["fiscal_year"] for row in fact_rows} == {"2020"}
    log = run_log(tmp_path)
    assert (log["status"], log["rows"]) == ("completed", fy2020_counts)
    assert [gate["passed"] for gate in log["gates"] if gate["gate"] == "freshness"] == [
        False
    ]


def test_orphaned_foreign_keys_fail_procurement_integrity_gate(sample, tmp_path):
    store = run_procurement(sample("awards"), tmp_path, AS_OF)
    assert collect_by_key(store["quality_gates"], "gate", "passed")[
        "referential_integrity"
    ]
    facts_df = store["fact_awards"]
    store.write(
        "fact_awards",
        facts_df.withColumn("recipient_id", -facts_df.recipient_id),
        "csv",
    )
    gates_df = evaluate_procurement_gates(store["cleaned_awards"], store, AS_OF)
    assert collect_by_key(gates_df, "gate", "score")["referential_integrity"] == 0.5


def test_snapshot_dimensions_stay_unique_when_ids_differ_only_in_case(extract):
    timestamp = "2025-06-01T00:00:00"
    markets_df = extract(
        "coin_markets", [{"coin_id": "btc"}, {"coin_id": "BTC"}], extracted_at=timestamp
    )
    records = [{"payload": '[{"id": "big"}, {"id": " Big"}]', "feed": "exchanges"}]
    responses_df = extract(
        "api_responses", records, http_status=200, fetched_at=timestamp
    )
    star_schemas = {
        "coin": coin_star(markets_df, responses_df),
        "exchange": exchange_star(responses_df),
    }
    for name, star in star_schemas.items():
        assert (
            star[f"fact_{name}_metrics"]
            .join(star[f"dim_{name}"], f"{name}_key")
            .count()
            == 2
        )
        assert (star[f"dim_{name}"].count(), star[f"{name}_listings"].count()) == (1, 2)


def test_filings_model_preserves_all_facts(sample, tmp_path):
    store = run_filing_cohort(sample("filing_facts"), sample("api_responses"), tmp_path)
    counts = store.row_counts
    assert counts["fact_filings"] == counts["cleaned_facts"] and all(counts.values())
    assert (
        len(collect_by_key(store["dim_filing"], "accession_number"))
        == counts["dim_filing"]
    )
    assert (
        sorted(collect_by_key(store["dim_company"], "company_id"))[-1]
        == counts["dim_company"]
    )


def test_hospital_job_filters_by_state(extract, tmp_path):
    rows_by_feed = {
        "hospitals": [
            {"facility_id": " H1 ", "state": "TX", "hospital_overall_rating": "4"},
            {"facility_id": "H2", "state": "NY"},
        ],
        "hospital_measures": [
            {"facility_id": "H1", "measure_id": "M", "score": "Not Available"},
            {"facility_id": "H2", "measure_id": "M", "score": "7"},
        ],
    }
    records = [
        {"feed": feed, "payload": json.dumps({"results": rows})}
        for feed, rows in rows_by_feed.items()
    ]
    responses_df = extract(
        "api_responses", [*records, {"feed": "hospitals"}], http_status=200
    )
    store = run_hospital_quality(responses_df, tmp_path, AS_OF, states=["TX"])

    assert collect_sorted_rows(
        store["dim_hospital"], "hospital_key", "facility_id"
    ) == [(1, "H1")]
    fact_id = hashlib.md5(b"H1_M_quality").hexdigest()[:12]
    assert collect_sorted_rows(store["fact_quality"]) == [
        (fact_id, "H1", "M", None, "quality", AS_OF)
    ]
    assert run_log(tmp_path)["responses"]["unusable"] == 1


def test_failed_gates_lower_quality_score_without_failing_job(sample, tmp_path):
    store = run_renewable_penetration(
        sample("grid_readings"), tmp_path, expected_authorities=500
    )
    assert run_log(tmp_path)["quality_score"] == 75
    assert len(store.row_counts) == 7 and all(store.row_counts.values())


def test_vulnerability_job_writes_reports(sample, tmp_path):
    store = run_vulnerability_priority(sample("api_responses"), tmp_path, AS_OF)
    assert collect_sorted_rows(store["reports/vulnerabilities"]) == collect_sorted_rows(
        store["vulnerabilities"]
    )
    assert store.row_counts["kpis/top_priority"] == 10
    assert len(run_log(tmp_path)["gates"]) == 2


def test_conversion_reports_missing_fx_rates(extract, sample, tmp_path):
    facts_df = extract(
        "filing_facts",
        [{"unit": "XXX"}, {"unit": "xxx"}, {"unit": "USD"}],
        fact_value=1,
    )
    store = run_conversion(facts_df, sample("fx_rates"), tmp_path, ["USD"])
    assert collect_sorted_rows(store["missing_rates"]) == [
        (1, "USD", "XXX", 1),
        (2, "USD", "XXX", 1),
    ]
    assert store.row_counts["converted_amounts"] == 1


def test_completed_extract_is_reused_unless_refreshed(sample, tmp_path):
    responses_df = sample("api_responses")
    row_count = extract_company_facts(responses_df, tmp_path)["company_facts"].count()
    assert (
        extract_company_facts(responses_df.limit(0), tmp_path)["company_facts"].count()
        == row_count
        > 0
    )
    assert run_log(tmp_path)["reused"]
    assert extract_company_facts(responses_df.limit(0), tmp_path, refresh=True)[
        "company_facts"
    ].isEmpty()


@pytest.fixture
def orders(tmp_path):
    path = tmp_path / "orders.csv"
    path.write_text('Order No, Unit-Price,Note\n1,2.5,"a, ""b""\nc"\n1,n/a,\n')
    return path


def test_csv_etl_casts_transforms_and_writes_despite_failed_gate(
    spark, orders, tmp_path
):
    config = EtlConfig(
        column_types={"order_no": "int", "unit_price": "float", "absent": "int"},
        steps=[lambda df: df.selectExpr("*", "2 * unit_price AS doubled")],
        key_columns=["order_no"],
        output_format="json",
    )
    store = run_csv_etl(spark, orders, tmp_path / "out", config)
    assert collect_sorted_rows(store["records"]) == [
        (1, None, None, None),
        (1, 2.5, 'a, "b"\nc', 5),
    ]
    assert run_log(tmp_path / "out")["quality"]["issues"] == [
        "uniqueness below threshold"
    ]


def test_csv_etl_with_fail_on_error_raises_before_writing(spark, orders, tmp_path):
    with pytest.raises(QualityGateError, match="completeness"):
        run_csv_etl(spark, orders, tmp_path / "out", EtlConfig(fail_on_error=True))
    assert not (tmp_path / "out" / "records").exists()
    assert run_log(tmp_path / "out")["status"] == "failed"


def test_yearly_ingest_resolves_columns_from_each_file_header(spark, tmp_path):
    csv_by_year = {
        "2020": "Prscrbr_NPI,Tot_Clms,Brnd_Name,Gnrc_Name\n007,*,,generic\n",
        "2021": "Tot_Drug_Cst,Extra,Brnd_Name,Prscrbr_NPI\n1.50,x,Brand,008\n",
    }
    for year, text in csv_by_year.items():
        (tmp_path / year).mkdir()
        (tmp_path / year / "part.csv").write_text(text)
    prescriptions_df = ingest_yearly_files(
        spark, tmp_path, [2020, 2021], tmp_path / "out"
    )["prescriptions"]
    assert collect_sorted_rows(
        prescriptions_df,
        "data_year",
        "npi",
        "drug_name",
        "total_claims",
        "total_drug_cost",
    ) == [
        (2020, "007", "generic", None, None),
        (2021, "008", "Brand", None, Decimal("1.50")),
    ]
    with pytest.raises(FileNotFoundError, match="2022"):
        ingest_yearly_files(spark, tmp_path, [2021, 2022], tmp_path / "out")


def test_gzipped_dumps_preserve_quotes_short_lines_and_line_order(spark, tmp_path):
    # The malformed lines are synthetic test data.
    lines = [
        "tconst\ttitleType",
        't1\tmovie\t"Stray\t\\N\t1\tsoon',
        "t1\tshort\tLater",
        "t2\tmovie\r",
    ]
    (tmp_path / "titles.tsv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    titles_df = dump.titles(
        dump.read_dump_files(spark, {"titles": tmp_path / "titles.tsv.gz"})
    )
    columns = ["tconst", "primary_title", "original_title", "is_adult", "start_year"]
    assert collect_sorted_rows(titles_df, *columns) == [
        ("t1", '"Stray', None, True, None),
        ("t2", None, None, False, None),
    ]


def test_media_warehouse_from_gzipped_files_matches_reference_sql(
    spark, sample, data_root, tmp_path
):
    rows = sample("title_dump").orderBy("line_seq").collect()
    for file_name, columns in dump.LAYOUTS.items():
        lines = [
            "\t".join(columns),
            *(row.line_text for row in rows if row.file_name == file_name),
        ]
        (tmp_path / f"{file_name}.tsv.gz").write_bytes(
            gzip.compress("\n".join(lines).encode())
        )
    store = load_from_files(spark, tmp_path, tmp_path / "out")
    assert_matches_sql(
        store["dim_title"].select("tconst"), LOADED_TITLES_SQL, data_root / "sf0.001"
    )
    assert all(
        store.row_counts[name]
        for name in ("fact_ratings", "fact_credits", "dim_person")
    )


def test_failed_load_still_writes_run_log(sample, tmp_path):
    with pytest.raises(AnalysisException):
        GAMES.load(sample("game_snapshots").drop("appid"), output=tmp_path)
    assert run_log(tmp_path)["status"] == "failed"
    assert "appid" in run_log(tmp_path)["error"]


def test_checksums_match_output_files(spark, data_root):
    rows = output_file_checksums(spark, str(data_root / "sf0.001")).collect()
    assert {"dim_game", "fact_game_metrics", "top_games"} <= {
        row.table_name for row in rows
    }
    for row in rows:
        content = Path(urlparse(row.file_path).path).read_bytes()
        assert (row.size_bytes, row.sha256) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )


def test_snapshot_job_tags_source_writes_manifests_and_warns_on_orphan_keys(
    table, tmp_path
):
    def build_star(df):
        return {
            "fact_sales": df,
            "dim_shop": df.select("shop_key").where("shop_key = 'a'"),
        }

    job = SnapshotJob(
        "shops", "tills", ("sales",), build_star, "fact_sales", ("shop_key",)
    )
    facts_df = table(
        "shop_key string, date_key int", [("a", 20250101), ("b", 20250101)]
    )
    job.run(facts_df, output=tmp_path)
    store = job.run(facts_df, output=tmp_path)

    assert collect_sorted_rows(store["fact_sales"], "shop_key", "_source") == [
        ("a", "tills"),
        ("b", "tills"),
    ]
    assert all(verify_table(store, name).first().verified for name in store.row_counts)
    assert run_log(tmp_path)["warnings"] == [
        "fact_sales.shop_key: 1 keys have no member"
    ]


def test_all_verticals_report_entity_counts(spark, data_dir):
    runs_df = all_verticals_run(spark, data_dir)
    assert_matches_sql(
        runs_df.select("vertical", "entities", "fact_rows"), VERTICAL_COUNTS, data_dir
    )
    assert set(collect_by_key(runs_df, "job_id", "run_status").values()) == {
        "completed"
    }


def test_vertical_failures_are_isolated(spark, sample, tmp_path):
    # The coin extract is missing, and the betting vertical has no responses.
    ownership_df = sample("api_responses").where("feed = 'ownership'")
    ownership_df.write.parquet(str(tmp_path / "api_responses.parquet"))
    output_dir = tmp_path / "out"
    runs = collect_by_key(
        run_verticals(spark, tmp_path, output_dir, ["crypto", "betting", "gaming"]),
        "job",
    )

    statuses = {job: (run.status, run.fact_rows > 0) for job, run in runs.items()}
    failed = ("failed", False)
    assert statuses == {
        "crypto": failed,
        "betting": failed,
        "gaming": ("completed", True),
    }
    assert json.loads((output_dir / "summary.json").read_text()) == {
        "total_jobs": 3,
        "completed": 1,
        "failed": 2,
        "total_rows": sum(runs["gaming"].rows.values()),
    }
    run_verticals(spark, tmp_path, output_dir, ["crypto"])
    assert len(collect_by_key(read_run_history(spark, output_dir), "job_id")) == 4


def test_cli_runs_jobs_and_queries(spark, data_root, orders, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    config_path = tmp_path / "config.json"
    config_path.write_text(json.dumps({"column_types": {"unit_price": "float"}}))
    input_dir = data_root / "sf0.001"
    commands = {
        "etl": ["csv-etl", f"--input={orders}", f"--config={config_path}"],
        "fx": ["fx-conversion", f"--input={input_dir}", "--targets", "GBP"],
        "exchanges": ["exchanges-snapshot", f"--input={input_dir}"],
    }
    for name, args in commands.items():
        cli.main([*args, f"--output={tmp_path / name}"])
        assert run_log(tmp_path / name)["status"] == "completed"
    cli.main(
        [
            "query",
            "generation_mix",
            f"--input={input_dir}",
            f"--output={tmp_path}",
            "--format=csv",
        ]
    )
    shares = [
        float(row["pct_of_total"]) for row in read_csv_rows(tmp_path / "generation_mix")
    ]
    assert sum(shares) == pytest.approx(100)


@pytest.mark.parametrize(
    ("command", "listed"), [([], "stream-intake"), (["query"], "max_drawdown")]
)
def test_help_lists_jobs_and_queries(capsys, command, listed):
    with pytest.raises(SystemExit):
        cli.main([*command, "--help"])
    assert listed in capsys.readouterr().out
