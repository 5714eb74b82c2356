"""Builders for small test archives, catalog pages and canonical rows."""

import io
import warnings
from collections.abc import Iterable
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZIP_STORED, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollbook.schema import CANONICAL_COLUMNS

HEADER = "id,nom_estab,codigo_act,cve_ent,entidad\n"

LINEAGE = {
    "snapshot_period": "2020",
    "source_file": "a.zip",
    "federation": "09",
    "schema_version": "v1",
    "extraction_ts": "2020-06-01T00:00:00+00:00",
}


def build_zip(
    *members: tuple[str, str | bytes], compression: int = ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive with the members in order. Text is encoded as Latin-1; duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, data in members:
            archive.writestr(
                name, data.encode("latin-1") if isinstance(data, str) else data
            )
    return buffer.getvalue()


def build_corrupt_zip(*members: tuple[str, str]) -> bytes:
    """Build a deliberately corrupt ZIP archive in which each member containing FLIP fails its CRC check."""
    return build_zip(*members, compression=ZIP_STORED).replace(b"FLIP", b"FLOP")


def publish(
    root: Path, archives: dict[str, bytes | None], dataset: str = "padron"
) -> list[str]:
    """Write archives in the portal's directory layout and return their URLs. A None value gives a broken link."""
    urls = []
    for name, body in archives.items():
        mirror, _, filename = name.rpartition("/")
        path = root / mirror / "contenidos" / "masiva" / dataset / "2024" / filename
        path.parent.mkdir(parents=True, exist_ok=True)
        if body is not None:
            path.write_bytes(body)
        urls.append(path.as_uri())
    return urls


def catalog(
    spark: SparkSession, urls: Iterable[str], extra_html: str = ""
) -> DataFrame:
    """Create a DataFrame with a single catalog page that links to the URLs."""
    html = extra_html + "".join(f'<a href="{url}">CSV</a>' for url in urls)
    return spark.createDataFrame(
        [(1, "https://portal.example/index.html", html)],
        "page_id long, url string, html string",
    )


def stored_rows(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the canonical schema, filling missing columns with default lineage or nulls."""
    schema = pa.schema(dict.fromkeys(CANONICAL_COLUMNS, pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([LINEAGE | row for row in rows], schema)
    )
