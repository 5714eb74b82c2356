import csv
import hashlib
import io
import random
import tracemalloc
from collections import defaultdict
from itertools import chain, repeat

import pytest
from pyspark.errors import PythonException

from rollbook.jobs import archives
from rollbook.operators.inventory import inspect_archives
from rollbook.plans.load import ReadOptions, stage_archives
from rollbook.sources import csv_records
from tests.support import plain_ingest
from tests.support.builders import HEADER, build_corrupt_zip, build_zip
from tests.support.compare import assert_same_rows


def get_readable_archives(data_dir):
    return [
        a
        for a in plain_ingest.archives(data_dir)
        if a.fault not in ("bad_zip", "no_csv")
    ]


def stage(spark, staging_dir, bodies, **options):
    archives_df = spark.createDataFrame(list(bodies.items()), "url string, body binary")
    return stage_archives(archives_df, "body", str(staging_dir), ReadOptions(**options))


def test_members_are_listed_in_archive_order(spark, data_dir):
    expected = []
    for archive in plain_ingest.archives(data_dir):
        expected += [
            (
                archive.url,
                index,
                member.name,
                member.size,
                member is archive.data,
                member.first_line,
            )
            for index, member in enumerate(archive.members)
        ] or [(archive.url, -1, None, None, False, None)]
    assert_same_rows(archives.list_archive_members(spark, data_dir), expected)


def test_data_member_is_first_non_dictionary_csv_by_name(spark, data_dir):
    expected = [
        (
            (a.url, a.data.name, len(a.csv_members(dictionary=False)) - 1, None)
            if a.data
            else (a.url, None, 0, a.fault)
        )
        for a in plain_ingest.archives(data_dir)
    ]
    assert_same_rows(archives.select_data_member(spark, data_dir), expected)


def test_period_is_inferred_from_file_name_with_metadata_fallback(spark, data_dir):
    reference_archives = plain_ingest.archives(data_dir)
    expected = [
        (a.url, a.period, a.taken_from, plain_ingest.table_name(a.period))
        for a in reference_archives
    ]
    assert_same_rows(archives.infer_snapshot_period(spark, data_dir), expected)


def test_records_match_stdlib_csv_parser(spark, data_dir, tmp_path):
    reference_archives = plain_ingest.archives(data_dir)
    expected = [
        (
            a.url,
            row_no,
            len(cells),
            "|".join(cells + [""] * (len(a.names) - len(cells))),
        )
        for a in reference_archives
        for row_no, cells in enumerate(a.records, 1)
    ]
    assert_same_rows(archives.scan_zipped_csv(spark, data_dir, str(tmp_path)), expected)
    file_status_df = spark.read.parquet(str(tmp_path / "files"))
    assert_same_rows(
        file_status_df.selectExpr("url", "fault", "if(fault IS NULL, n_records, 0)"),
        [(a.url, a.fault, len(a.records)) for a in reference_archives],
    )


def test_duplicate_archives_are_grouped_by_uncompressed_data_hash(spark, data_dir):
    mtimes = {
        row["url"]: row["modified_at"]
        for row in plain_ingest.table(data_dir, "portal_archives")
    }
    urls_by_digest = defaultdict(list)
    for archive in get_readable_archives(data_dir):
        urls_by_digest[hashlib.sha256(archive.data.content).hexdigest()].append(
            archive.url
        )
    expected = [
        (
            url,
            digest,
            len(urls),
            min(urls, key=lambda u: (mtimes[u] is None, mtimes[u] or 0, u)),
        )
        for digest, urls in urls_by_digest.items()
        for url in urls
    ]
    assert_same_rows(archives.find_duplicate_archives(spark, data_dir), expected)


def test_encoding_is_detected_from_full_content(spark, data_dir):
    expected = []
    for archive in get_readable_archives(data_dir):
        content = archive.data.content
        n_non_ascii = sum(byte >= 0x80 for byte in content)
        is_utf8 = content.decode("utf-8", "replace").encode() == content
        encoding = "ascii" if not n_non_ascii else "utf8" if is_utf8 else "latin1"
        expected.append(
            (
                archive.url,
                len(content),
                n_non_ascii,
                encoding,
                content[:3] == b"\xef\xbb\xbf",
            )
        )
    assert_same_rows(archives.detect_archive_encoding(spark, data_dir), expected)


def test_data_dictionary_is_compared_with_header(spark, data_dir):
    expected = []
    for archive in (a for a in plain_ingest.archives(data_dir) if not a.fault):
        members = archive.csv_members(dictionary=True)
        if parsed := members and plain_ingest.parse_csv(members[0].content):
            documented = set(
                plain_ingest.resolve_column_names(
                    [cells[0] for cells in parsed[1:]], data_dir
                )
            )
            column_diffs = (
                set(archive.names) - documented,
                documented - set(archive.names),
            )
            expected.append(
                (
                    archive.url,
                    True,
                    *(",".join(sorted(names)) for names in column_diffs),
                )
            )
        else:
            expected.append((archive.url, False, None, None))
    assert_same_rows(archives.check_dictionary_headers(spark, data_dir), expected)


@pytest.mark.parametrize("block_bytes", [1, 7, 1 << 20])
def test_random_cells_round_trip_at_any_block_size(spark, tmp_path, block_bytes):
    rng = random.Random(block_bytes)
    bodies, expected = {}, []
    for file_no in range(40):
        records = [
            [
                "".join(rng.choices('ab é,"\n\r\x85\\', k=rng.randrange(5)))
                for _ in range(width)
            ]
            for width in rng.choices([1, 2, 3, 4], k=30)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerows([["a", "b,", "c", "d"], *records])
        bodies[str(file_no)] = build_zip(("data.csv", buffer.getvalue()))
        expected += [
            (str(file_no), row_no, cells) for row_no, cells in enumerate(records, 1)
        ]
    staging = stage(spark, tmp_path, bodies, block_bytes=block_bytes)
    records = staging.rows.join(staging.sound_files(), "file_id")
    assert_same_rows(records.select("url", "row_no", "cells"), expected)


def cut(make_blocks):
    return list(
        chain.from_iterable(
            csv_records.iter_validated_records(make_blocks(), make_blocks)
        )
    )


def test_block_boundaries_do_not_affect_stray_quote_parsing():
    def try_parse(make_blocks):
        try:
            return cut(make_blocks)
        except csv_records.MalformedCsvError:
            return None

    rng = random.Random(0)
    for _ in range(5000):
        text = "a," * 20 + "\n" + "".join(rng.choices('a,""\n\r', k=rng.randrange(16)))
        assert try_parse(lambda: iter(text)) == try_parse(lambda: iter([text])), text


def test_very_large_valid_record_is_accepted():
    block = "x" * (1 << 20)
    _, record, last_record = cut(
        lambda: chain(['h\n"'], repeat(block, 264), ['"\nlast'])
    )
    assert (len(record), last_record) == (264 * len(block) + 2, "last")


def test_unclosed_quote_is_detected_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(csv_records, "LOOK_AHEAD_CHARS", 1 << 18)
    tracemalloc.start()
    with pytest.raises(csv_records.MalformedCsvError, match="never closed"):
        cut(lambda: chain(['h\n"'], repeat("1,2\n" * (1 << 14), 500)))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 1 << 21


def test_record_over_spark_string_limit_raises_record_too_large(monkeypatch):
    monkeypatch.setattr(csv_records, "LONGEST_SPARK_STRING", 100)
    with pytest.raises(csv_records.RecordTooLargeError):
        cut(lambda: iter("h\n" + "x" * 200))


def test_checksum_failure_takes_precedence_over_earlier_malformed_record(
    spark, tmp_path
):
    body = build_corrupt_zip(
        ("data.csv", HEADER + "1,2,3,4,5,6\n" + "1,A\n" * 5000 + "FLIP\n")
    )
    assert (
        stage(spark, tmp_path, {"a": body}, block_bytes=64).files.first().fault
        == "bad_zip"
    )


def test_multibyte_characters_are_decoded_across_block_boundaries(spark, tmp_path):
    bodies = {
        "utf8": build_zip(("data.csv", "name\nCAFÉ 😀\n".encode())),
        "latin1": build_zip(("data.csv", "name\nCAFÉ\n")),
    }
    staging = stage(spark, tmp_path, bodies, encoding="utf-8", block_bytes=1)
    assert_same_rows(
        staging.files.select("url", "fault"), [("utf8", None), ("latin1", "bad_csv")]
    )
    assert_same_rows(staging.rows.select("cells"), [(["CAFÉ 😀"],)])


def test_truncated_or_corrupt_archives_do_not_fail_the_job(spark, tmp_path):
    body = build_zip(
        ("metadatos_padron.txt", "Identifier: a"), ("data.csv", HEADER + "1,A\n2,B\n")
    )
    bodies = {f"cut-{offset}": body[:offset] for offset in range(len(body))}
    for offset in range(len(body)):
        for mask in (0x01, 0x0C, 0xFF):
            bodies[f"flip-{offset}-{mask}"] = (
                body[:offset] + bytes([body[offset] ^ mask]) + body[offset + 1 :]
            )
    staging = stage(spark, tmp_path, bodies)
    assert staging.files.count() == len(bodies)
    assert_same_rows(staging.sound_files().select("n_records").distinct(), [(2,)])


def test_storage_error_fails_the_task_instead_of_marking_file_invalid(spark, tmp_path):
    missing_file_df = spark.createDataFrame(
        [("a", str(tmp_path / "gone.zip"))], "url string, path string"
    )
    with pytest.raises(PythonException, match="StorageError"):
        inspect_archives(missing_file_df, "path").collect()
