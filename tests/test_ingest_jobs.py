"""End-to-end tests that run the ingest jobs on a recorded portal and compare them with the reference ingest."""

import re
from collections import Counter, defaultdict

import pytest

from rollbook.jobs import ingest
from rollbook.jobs.sql import build_job_queries
from rollbook.sources.reports import read_latest, read_runs
from rollbook.sources.store import ParquetStore
from tests.support import odd_tables, plain_ingest
from tests.support.builders import HEADER, LINEAGE, build_zip
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plain_ingest import count_distinct_ids, federation, table_name


def get_ingested_rows(data_dir):
    return [row for archive in plain_ingest.ingested(data_dir) for row in archive.rows]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def test_tables_contain_all_values_from_valid_archives(spark, data_dir):
    expected = [
        (table_name(r["snapshot_period"]), *r.values())
        for r in get_ingested_rows(data_dir)
    ]
    assert_same_rows(ingest.ingest_to_tables(spark, data_dir), expected)


def test_parquet_store_counts_by_period_and_federation(spark, data_dir):
    groups = group_by(
        get_ingested_rows(data_dir),
        lambda row: (row["snapshot_period"], row["federation"]),
    )
    expected = [
        (*key, table_name(key[0]), len(rows), count_distinct_ids(rows))
        + tuple(
            sum(row[name] is not None for row in rows)
            for name in ("nom_estab", "raw_extra_json")
        )
        for key, rows in groups.items()
    ]
    assert_same_rows(ingest.ingest_to_parquet(spark, data_dir), expected)


def test_only_selected_federations_are_downloaded(spark, data_dir, tmp_path):
    federations = ("09", "15", "31-33")
    selected = [
        a for a in plain_ingest.ingested(data_dir) if federation(a.url) in federations
    ]
    result_df = ingest.ingest_selected_federations(spark, data_dir, str(tmp_path))
    assert_same_rows(result_df, [archive.findings for archive in selected])
    landed_files = [
        path for path in (tmp_path / "landing").rglob("*") if path.is_file()
    ]
    assert len(landed_files) == sum(archive.fault != "download" for archive in selected)


def test_report_accounts_for_every_link_and_row(spark, data_dir, tmp_path):
    status_counts = Counter(
        archive.fault for archive in plain_ingest.ingested(data_dir)
    )
    n_links = status_counts.total()
    n_rows = len(get_ingested_rows(data_dir))
    (report,) = ingest.ingest_run_report(spark, data_dir, str(tmp_path)).collect()
    assert (
        report.discovered_links
        == report.selected_links
        == report.expected_files
        == n_links
    )
    assert report.downloaded_files == n_links - status_counts["download"]
    assert (report.processed_files, report.failed_files) == (
        status_counts[None],
        n_links - status_counts[None],
    )
    assert report.total_rows >= report.written_rows == n_rows
    assert report.badge_mismatches == sum(
        not page.is_ok for page in plain_ingest.pages(data_dir)
    )
    assert report.completeness_ratio == pytest.approx(
        status_counts[None] / n_links, abs=5e-5
    )
    assert ParquetStore(spark, str(tmp_path / "store")).read().count() == n_rows


def test_file_stats_report_result_for_each_link(spark, odd_dir):
    expected = [
        (n, *archive.findings)
        for n, archive in enumerate(plain_ingest.ingested(odd_dir), 1)
    ]
    stats_df = ingest.file_stats(spark, odd_dir)
    assert_same_rows(stats_df.drop("total_rows", "message"), expected)
    assert stats_df.filter(
        "total_rows != written_rows AND NOT error <=> 'bad_csv'"
    ).isEmpty()
    row_totals_df = stats_df.groupBy("federation").sum("total_rows")
    assert_same_rows(
        ingest.run_summary(spark, odd_dir).select("federation", "total_rows"),
        row_totals_df,
    )


def test_each_warning_and_error_is_logged_once(spark, data_dir):
    failures_by_url = {
        row["url"]: row["failing_requests"]
        for row in plain_ingest.table(data_dir, "portal_archives")
    }
    expected = [
        (
            "badge",
            page.page_id,
            None,
            None,
            "unreadable" if page.badge is None else "mismatch",
            "WARNING",
        )
        for page in plain_ingest.pages(data_dir)
        if page.badge is None or not page.is_ok
    ]
    for archive in plain_ingest.ingested(data_dir):
        n_failed = min(failures_by_url.get(re.split("[?#]", archive.url)[0], 3), 3)
        expected += [
            ("attempt", None, archive.url, n + 1, None, "WARNING")
            for n in range(n_failed)
        ]
        expected += [("file", None, archive.url, None, archive.fault, "ERROR")] * bool(
            archive.fault
        )
    log_rows = ingest.ingest_warning_log(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in log_rows], expected)
    assert all(
        row.message.startswith(f"Failed file {row.href}: ") == (row.kind == "file")
        for row in log_rows
    )


def test_backfill_loads_missing_archives_with_directory_year_as_period(spark, data_dir):
    by_url = {archive.url: archive for archive in plain_ingest.archives(data_dir)}
    expected = []
    for url in run_sql(build_job_queries()["backfill_manifest"], data_dir)[
        "url"
    ].to_pylist():
        result = ("unknown", "download", 0, 0, True)
        if plain_ingest.find_portal_response(url, data_dir):
            rows = by_url[url].rows
            result = (
                url.split("/")[-2],
                by_url[url].fault or "loaded",
                len(rows),
                count_distinct_ids(rows),
                not rows,
            )
        expected.append((url, federation(url), *result))
    assert_same_rows(ingest.ingest_backfill(spark, data_dir), expected)


def test_backfill_does_not_shuffle_ids_from_files_outside_manifest(
    spark, small_dir, tmp_path, event_log
):
    url = "https://portal.example/contenidos/masiva/padron/2024/padron_09_20190520_csv.zip"
    archive = {
        "url": url,
        "failing_requests": 0,
        "body": build_zip(("data.csv", HEADER + "1,A\n1,B\n2,C\n,D\n")),
    }
    history = [LINEAGE | {"id": str(i)} for i in range(20_000)]
    tables = odd_tables.build() | {
        "establishments": history,
        "portal_archives": [archive],
    }
    report_df = ingest.ingest_backfill(
        spark, odd_tables.write(tmp_path, tables, like=small_dir)
    )
    assert event_log.rows_shuffled(report_df.collect) < len(history) / 4
    assert_same_rows(
        report_df.filter("NOT still_missing").select(
            "url", "stored_rows", "stored_ids"
        ),
        [(url, 4, 2)],
    )


def test_stored_rows_are_counted_per_period_without_broadcast(spark, salted_joins):
    schema = "source_file string, snapshot_period string, id string"
    selected = [
        ("a", "2020", "1"),
        ("a", "2020", "1"),
        ("a", "2020", None),
        ("a", "2021", "1"),
        (None, "2020", "1"),
    ]
    stored_df = spark.createDataFrame(
        [*selected, ("a", "2022", "1"), ("b", "2020", "1")], schema
    )
    counts_df = ingest._count_stored_rows(
        stored_df, spark.createDataFrame(selected, schema)
    )
    assert_same_rows(counts_df, [("a", "2020", 3, 1), ("a", "2021", 1, 1)])


def test_reopened_tables_contain_history_and_release(spark, data_dir):
    rows = [*plain_ingest.table(data_dir, "establishments")]
    rows += [row for archive in plain_ingest.archives(data_dir) for row in archive.rows]
    groups = group_by(rows, lambda row: (row["snapshot_period"], row["federation"]))
    expected = [
        (table_name(key[0]), *key, len(group), count_distinct_ids(group))
        for key, group in groups.items()
    ]
    assert_same_rows(ingest.reopen_snapshot_tables(spark, data_dir), expected)


def test_run_summary_aggregates_by_federation(spark, odd_dir):
    expected = []
    for federation_code, group in group_by(
        plain_ingest.ingested(odd_dir), lambda a: federation(a.url)
    ).items():
        status_counts = Counter(a.fault for a in group)
        n_rows = sum(len(a.records) for a in group)
        counts = (
            len(group) - status_counts["download"],
            status_counts[None],
            len(group),
            n_rows,
        )
        expected.append(
            (federation_code, *counts, round(status_counts[None] / len(group), 4))
        )
    assert_same_rows(ingest.run_summary(spark, odd_dir).drop("total_rows"), expected)


def test_release_is_appended_to_history(spark, data_dir):
    def group_by_table(rows):
        return group_by(rows, lambda row: table_name(row["snapshot_period"]))

    old = group_by_table(plain_ingest.table(data_dir, "establishments"))
    new = group_by_table(get_ingested_rows(data_dir))
    expected = [
        (
            name,
            len(old[name]),
            len(new[name]),
            len(rows := old[name] + new[name]),
            count_distinct_ids(rows),
        )
        for name in {*old, *new}
    ]
    assert_same_rows(ingest.append_release_to_history(spark, data_dir), expected)


def test_resumed_run_ingests_each_link_exactly_once(spark, data_dir):
    reference_archives = plain_ingest.ingested(data_dir)
    expected = [
        (a.url, a.fault or "loaded", len(a.rows), count_distinct_ids(a.rows))
        for a in reference_archives
    ]
    assert_same_rows(ingest.resume_stopped_ingest(spark, data_dir), expected)


def test_resumed_run_writes_one_report_covering_both_attempts(
    spark, small_dir, tmp_path
):
    ingest.resume_stopped_ingest(spark, small_dir, str(tmp_path))
    (report,) = read_latest(spark, str(tmp_path / "reports")).collect()
    assert read_runs(spark, str(tmp_path / "reports")).count() == 1
    assert len(list(tmp_path.glob("runs/*/waves/*"))) == 2
    assert len(report.file_reports) == len(plain_ingest.manifest(small_dir))


def test_landed_archives_are_loaded_and_reported(spark, data_dir, tmp_path):
    reference_archives = plain_ingest.archives(data_dir)
    result_df = ingest.load_landed_archives(spark, data_dir, str(tmp_path))
    assert_same_rows(result_df, [archive.findings for archive in reference_archives])
    stored_df = ParquetStore(spark, str(tmp_path / "store")).read()
    assert stored_df.count() == sum(
        len(archive.records) for archive in reference_archives
    )


def test_invalid_archives_are_quarantined_with_error_message(spark, odd_dir):
    quarantine_df = ingest.quarantine_failed_files(spark, odd_dir)
    expected = [
        (a.url, a.fault, True) for a in plain_ingest.archives(odd_dir) if a.fault
    ]
    assert_same_rows(
        quarantine_df.selectExpr("url", "error", "message != ''"), expected
    )


def test_streamed_archives_are_ingested_exactly_once(spark, data_dir):
    expected = [
        (a.url, a.period, federation(a.url), len(a.rows), count_distinct_ids(a.rows))
        for a in plain_ingest.archives(data_dir)
        if a.rows
    ]
    assert_same_rows(ingest.incremental_ingest(spark, data_dir), expected)
