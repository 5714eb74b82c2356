import hashlib
import io
from pathlib import Path

import pytest

from rollbook.jobs import archives
from rollbook.sources import downloads
from rollbook.sources.downloads import FetchPolicy, RequestFailedError
from tests.support import plain_ingest
from tests.support.builders import publish
from tests.support.compare import assert_same_rows


def list_files_recursively(directory: Path) -> list[Path]:
    return sorted(path for path in directory.rglob("*") if path.is_file())


def make_interrupted_request(n_failures):
    def request(attempt):
        yield b"first half, "
        if attempt <= n_failures:
            raise RequestFailedError(f"cut {attempt}")
        yield b"second half"

    return request


@pytest.fixture
def waits(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(downloads.time, "sleep", sleep_durations.append)
    return sleep_durations


def test_every_link_is_fetched_or_reported(spark, data_dir, tmp_path):
    expected, expected_files = [], []
    for link in plain_ingest.manifest(data_dir):
        result = (False, 3, None, None)
        if response := plain_ingest.find_portal_response(link["href"], data_dir):
            body = response["body"]
            attempts = max(response["failing_requests"], 0) + 1
            result = (True, attempts, len(body), hashlib.sha256(body).hexdigest())
            expected_files.append((link["file_name"], body))
        expected.append((link["href"], link["file_name"], *result))
    assert_same_rows(archives.fetch_archives(spark, data_dir, str(tmp_path)), expected)
    actual_files = [
        (path.name, path.read_bytes())
        for path in list_files_recursively(tmp_path / "landing")
    ]
    assert sorted(actual_files) == sorted(expected_files)


def test_retry_restarts_download_and_logs_failure(tmp_path, waits, caplog):
    result = downloads.download(
        make_interrupted_request(1), str(tmp_path / "a.zip"), FetchPolicy()
    )
    assert (result["attempts"], result["n_bytes"], result["download_error"]) == (
        2,
        23,
        None,
    )
    assert [path.read_bytes() for path in list_files_recursively(tmp_path)] == [
        b"first half, second half"
    ]
    assert waits == [2] and result["request_errors"] == ["cut 1"]
    assert (
        "WARNING" in caplog.text
        and "Attempt 1 of 3" in caplog.text
        and "cut 1" in caplog.text
    )


def test_exhausted_retries_report_last_error_and_leave_no_file(tmp_path, waits):
    result = downloads.download(
        make_interrupted_request(3), str(tmp_path / "a.zip"), FetchPolicy()
    )
    assert result == {
        "attempts": 3,
        "download_error": "cut 3",
        "request_errors": ["cut 1", "cut 2", "cut 3"],
    }
    assert list_files_recursively(tmp_path) == []
    assert waits == [2, 4]


def test_storage_error_is_raised_instead_of_reported_as_download_failure(tmp_path):
    (tmp_path / "taken").write_text("a file where a folder is needed")
    with pytest.raises(OSError):
        downloads.download(
            make_interrupted_request(0),
            str(tmp_path / "taken" / "a.zip"),
            FetchPolicy(),
        )


def test_body_shorter_than_content_length_fails(monkeypatch):
    class TruncatedResponse(io.BytesIO):
        length = 10

    monkeypatch.setattr(
        downloads, "urlopen", lambda url, timeout: TruncatedResponse(b"part")
    )
    with pytest.raises(RequestFailedError, match="before the end"):
        list(downloads.request_url("https://portal.example/a.zip", 1))


def test_real_urls_with_same_file_name_do_not_collide(spark, tmp_path):
    urls = publish(
        tmp_path / "the portal", {"a/x.zip": b"one", "b/x.zip": b"", "c/x.zip": None}
    )
    links_df = spark.createDataFrame([(url,) for url in urls], "href string")
    policy = FetchPolicy(first_wait_seconds=0, connections=2)
    fetched_df = downloads.fetch_archives(links_df, str(tmp_path / "land ing"), policy)
    non_empty, empty, missing = sorted(fetched_df.collect())
    assert (non_empty.n_bytes, empty.n_bytes, missing.path, missing.attempts) == (
        3,
        0,
        None,
        3,
    )
    assert "No such file" in missing.download_error
    landed_df = downloads.list_landed(spark, str(tmp_path / "land ing"))
    assert_same_rows(landed_df, [(non_empty.path, 3), (empty.path, 0)])


def test_archives_with_invalid_file_names_are_exported_to_landing(spark, tmp_path):
    names = [
        "padron_09_2024_" + "😀" * 300 + suffix for suffix in ("a.zip", "b.zip")
    ] + ["nul\x00.zip", ".."]
    archives_df = spark.createDataFrame(
        [(f"https://portal.example/{name}", b"x") for name in names], ["url", "body"]
    )
    landed = downloads.export_archives_to_landing(archives_df, str(tmp_path)).collect()
    assert_same_rows(
        downloads.list_landed(spark, str(tmp_path)), [(row.path, 1) for row in landed]
    )


def test_listing_is_recursive_and_skips_hidden_files(spark, tmp_path):
    for name in ("top.zip", "a/b/c/deep.zip", "a/.x.part", "_work/x.zip", "a/_SUCCESS"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    expected = [
        (f"file:{tmp_path}/{name}", 0) for name in ("top.zip", "a/b/c/deep.zip")
    ]
    assert_same_rows(downloads.list_landed(spark, str(tmp_path)), expected)
