"""The ingest done one file at a time with the standard library's parsers, to compare the jobs with."""

import csv
import io
import json
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq

from rollbook.jobs import FIXED_TIMESTAMP
from rollbook.schema import CANONICAL_COLUMNS, NULL_TOKENS, REQUIRED_COLUMNS

ARCHIVE_PATH_PATTERN = r"/contenidos/masiva/padron/\d{4}/padron_\d\d(-\d\d)?_(\d{8}|\d{4}(_\d\d)?)_csv\.zip$"


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


class Page(HTMLParser):
    def __init__(self, row: dict):
        super().__init__()
        self._anchors = []
        self._badges = []
        self._open = {}
        self.feed(row["html"] or "")
        self.close()
        self.page_id = row["page_id"]
        self.anchors = [(href, "".join(text).strip()) for href, text in self._anchors]
        self.links = [
            (pos, url, text)
            for pos, (href, text) in enumerate(self.anchors)
            if re.search(
                ARCHIVE_PATH_PATTERN,
                urlsplit(url := urljoin(row["url"], href)).path.lower(),
            )
        ]
        badge = "".join(self._badges[0]).strip() if self._badges else ""
        self.badge = int(badge) if re.fullmatch(r"[+-]?\d{1,9}", badge) else None
        self.n_links = len({url for _, url, _ in self.links})
        self.expected = None if self.badge is None else max(self.badge - 2, 0)
        self.is_ok = self.expected in (None, self.n_links)

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._open["a"] = []
            if dict(attrs).get("href"):
                self._anchors.append((dict(attrs)["href"], self._open["a"]))
        if tag == "span" and dict(attrs).get("id") == "badge_padron":
            self._badges.append(self._open.setdefault("span", []))

    def handle_endtag(self, tag):
        self._open.pop(tag, None)

    def handle_data(self, data):
        for text in self._open.values():
            text.append(data)


def pages(data_dir: str) -> list[Page]:
    return sorted(
        map(Page, table(data_dir, "catalog_pages")), key=lambda page: page.page_id
    )


def file_name(url: str) -> str:
    return urlsplit(url).path.rstrip("/").rpartition("/")[2]


def federation(url: str) -> str:
    found = re.search(r"padron_(\d\d?(-\d\d?)?)_", url.lower())
    return found[1].zfill(2) if found else "unknown"


def table_name(period: str) -> str:
    return "padron_" + (
        "_".join(re.split("[^a-z0-9_]+", period.lower())).strip("_") or "unknown"
    )


def manifest(data_dir: str) -> list[dict]:
    links = {}
    for page in pages(data_dir):
        for pos, url, text in page.links:
            first = {
                "href": url,
                "link_no": len(links) + 1,
                "page_id": page.page_id,
                "pos": pos,
            }
            link = links.setdefault(url, first)
            link.update(
                link_text=text, federation=federation(url), file_name=file_name(url)
            )
            link["n_anchors"] = link.get("n_anchors", 0) + 1
    return list(links.values())


def parse_csv(content: bytes | None) -> list[list[str]] | None:
    """Header and records; None if malformed. An unclosed quote swallows the added last line."""
    text = (content or b"").decode("latin-1") + "\nĀ"
    *records, last = filter(None, csv.reader(io.StringIO(text, newline="")))
    is_sound = last == ["Ā"] and records and max(map(len, records)) == len(records[0])
    return records if is_sound else None


def resolve_column_names(header: list[str], data_dir: str) -> list[str]:
    aliases = {
        row["alias_name"]: row["canonical_name"]
        for row in table(data_dir, "column_aliases")
    }
    names, uses = [], Counter()
    for cell in header:
        snake = "_".join(re.findall("[a-zA-Z0-9]+", cell)).lower()
        uses[name := aliases.get(snake, snake)] += 1
        names.append(name if uses[name] == 1 else f"{name}__{uses[name]}")
    return names


@dataclass
class Member:
    name: str
    size: int
    content: bytes | None

    @property
    def first_line(self) -> str | None:
        if self.content is not None and "metadatos_padron" in self.name.lower():
            return self.content.split(b"\n")[0].decode("latin-1").strip()


@dataclass
class Archive:
    url: str
    fault: str | None
    period: str = "unknown"
    taken_from: str = "none"
    members: list[Member] = field(default_factory=list)
    data: Member | None = None
    names: list[str] = field(default_factory=list)
    records: list[list[str]] = field(default_factory=list)

    def csv_members(self, dictionary: bool) -> list[Member]:
        found = (
            member for member in self.members if member.name.lower().endswith(".csv")
        )
        found = (
            m for m in found if ("diccionario_de_datos" in m.name.lower()) == dictionary
        )
        return sorted(found, key=lambda member: member.name)

    @property
    def unknown(self) -> list[str]:
        return [name for name in self.names if name not in CANONICAL_COLUMNS]

    @property
    def findings(self) -> tuple:
        missing = [] if self.fault else set(REQUIRED_COLUMNS) - set(self.names)
        lists = (",".join(sorted(names)) for names in (missing, self.unknown))
        return (
            self.url,
            federation(self.url),
            self.period,
            len(self.records),
            *lists,
            self.fault,
        )

    @property
    def rows(self) -> list[dict]:
        rows = []
        for record in self.records:
            row = {
                name: cell
                for name, cell in zip(self.names, record)
                if cell not in NULL_TOKENS
            }
            if self.unknown:
                extras = {name: row.get(name, "") for name in self.unknown}
                row["raw_extra_json"] = json.dumps(
                    extras, ensure_ascii=False, separators=(",", ":")
                )
            row.update(snapshot_period=self.period, source_file=file_name(self.url))
            row.update(
                federation=federation(self.url),
                schema_version="v1",
                extraction_ts=FIXED_TIMESTAMP,
            )
            rows.append({name: row.get(name) for name in CANONICAL_COLUMNS})
        return rows


def count_distinct_ids(rows: list[dict]) -> int:
    return len({row["id"] for row in rows} - {None})


def open_archive(url: str, body: bytes, data_dir: str) -> Archive:
    def content(info) -> bytes | None:
        try:
            return opened.read(info)
        except (BadZipFile, zlib.error, EOFError):
            return None

    archive = Archive(url, fault="bad_zip")
    try:
        opened = ZipFile(io.BytesIO(body))
        archive.members = [
            Member(i.filename, i.file_size, content(i)) for i in opened.infolist()
        ]
        archive.fault = "no_csv"
    except BadZipFile:
        pass
    lines = [
        m.first_line for m in archive.members if "metadatos_padron" in m.name.lower()
    ]
    if years := re.findall(r"20\d\d", file_name(url)):
        archive.period, archive.taken_from = years[0], "name"
    elif lines and (label := re.sub("Identifier:", "", lines[0] or "").strip()):
        archive.period, archive.taken_from = (
            re.sub("[.-]", "_", label).lower(),
            "metadata",
        )
    if candidates := archive.csv_members(dictionary=False):
        archive.data = candidates[0]
        archive.fault = "bad_zip" if archive.data.content is None else "bad_csv"
        if parsed := parse_csv(archive.data.content):
            archive.fault, archive.records = None, parsed[1:]
            archive.names = resolve_column_names(parsed[0], data_dir)
    return archive


@cache
def archives(data_dir: str) -> list[Archive]:
    served = table(data_dir, "portal_archives")
    return [open_archive(row["url"], row["body"], data_dir) for row in served]


def find_portal_response(href: str, data_dir: str) -> dict | None:
    """The row that serves a link within three attempts."""
    url = re.split("[?#]", href)[0]
    served = table(data_dir, "portal_archives")
    return next(
        (row for row in served if row["url"] == url and row["failing_requests"] < 3),
        None,
    )


@cache
def ingested(data_dir: str) -> list[Archive]:
    """What becomes of each link of the manifest."""
    return [
        (
            open_archive(link["href"], served["body"], data_dir)
            if (served := find_portal_response(link["href"], data_dir))
            else Archive(link["href"], fault="download")
        )
        for link in manifest(data_dir)
    ]
