"""Small input tables made up mostly of edge cases: nulls, ties, duplicates and malformed values.

All data is synthetic, including the phone numbers, email addresses and corrupted text.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from zipfile import ZIP_BZIP2

import pyarrow as pa
import pyarrow.parquet as pq

from rollbook.schema import CANONICAL_COLUMNS, DEFAULT_ALIASES
from tests.support.builders import HEADER, LINEAGE, build_corrupt_zip, build_zip

HOST = "https://portal.example"
FOLDER = "/contenidos/masiva/padron/2024/"
START = datetime(2021, 3, 31, 20, tzinfo=UTC)

DATES = (
    "20052019",
    "20190520",
    "31022019",
    "20312031",
    "123456789",
    "2019",
    "01012000",
    "20200229",
)
FILES = [
    f"data/downloads/portal.example{FOLDER}padron_09_{date}_csv.zip" for date in DATES
]

VALUES = {
    "id": [
        None,
        "",
        "007",
        "7",
        " 7",
        "T-1",
        "9" * 18,
        "9" * 19,
        "é",
        "😀",
        *map(str, range(100, 190)),
    ],
    "nom_estab": [
        *(
            None,
            "",
            " \t",
            "AB",
            "CAFÉ",
            "café ",
            "CAFÃ\x89",
            "Ã",
            "TALLER\u00a0\u0085LUNA",
        ),
        *(
            "TALLER LUNA",
            "TALLER LUNA II",
            "TALLER LUNAS",
            "PEÑA\nAZUL",
            "PENA AZUL",
            "😀😀😀 SOL",
            "€Ã©",
        ),
    ],
    "raz_social": [
        None,
        None,
        ".,",
        "SOL, S.A. DE C.V.",
        "sol  sa de cv",
        "LUNA SA",
        "LÚNA SA",
    ],
    "codigo_act": [
        None,
        "46111",
        "461110\n",
        "461110",
        "461110",
        "461121",
        "722511",
        "001122",
    ],
    "nombre_act": [None, "", "Tienda", " TIENDA", "Fonda"],
    "per_ocu": [
        None,
        "Sin dato",
        "1 a 4",
        "5 a 9",
        "05 A 9",
        " 5",
        "0",
        "999999999",
        "1234567890",
    ],
    "cod_postal": [None, "6700", "6700.0", "06700", "123456", " 6700", ".0", "6700.00"],
    "cve_ent": [None, "XX", "09", "9", "9.0", "9", "15", "15", "12345", "٩"],
    "entidad": [None, " ", "Norte", "NORTE ", "Sur"],
    "cve_mun": [None, "001", "1.0", "1", "2", "3"],
    "municipio": [None, "Río", "Rio", "RÍO"],
    "cve_loc": [None, "1", "0001", "2"],
    "ageb": [None, "", "1A", "1A", "1/2"],
    "manzana": [None, "1", "001", "2"],
    "telefono": [
        *[None] * 60,
        "0000000000",
        "0.0",
        "(055) 555-0101",
        "555550101.0",
        "12345678901",
    ],
    "correoelec": [
        *[None] * 90,
        "a@x.example",
        " A@X.EXAMPLE\n",
        "a b@x.test",
        "@x.test",
        "a@@.",
        "a@b",
    ],
    "www": [None, "", "no", "x.example"],
    "fecha_alta": [
        None,
        "2010-07",
        "2019-12",
        "2030-01",
        "1899-12",
        "2010-13",
        "07/2010",
        "2010-7",
    ],
    "clee": [
        *[None] * 400,
        "",
        " ",
        *(f" k{n}" for n in range(12)),
        *(f"K{n}" for n in range(24)),
    ],
    "snapshot_period": [
        "2005",
        *["2018", "2019", "2020", "2022"] * 3,
        "20200",
        "",
        "A b",
        "a_b",
        "(/é)",
    ],
    "source_file": [*FILES, "", "x_20190520_/y.zip"],
    "federation": ["09", "09", "9", "31-33", ""],
    "schema_version": ["v1"],
    "extraction_ts": [
        *(
            (START + timedelta(hours=hours)).isoformat()
            for hours in (0, 6, 12, 30, 77, 1000)
        ),
        (START + timedelta(hours=18, microseconds=1)).isoformat(),
        *("2021-02-30T00:00:00+00:00", "2021-04-01 00:00:00", ""),
    ],
    "raw_extra_json": [
        *(
            None,
            None,
            "",
            "{}",
            "null",
            "[1]",
            '"x"',
            '{"horario":"9-5"',
            "{'horario':'9'}",
        ),
        *(
            '{"horario":"9-5"} x',
            '{"horario":"1"}{"a":"2"}',
            '{"horario":"1"},{"a":"2"}',
        ),
        '{"horario": "a\\"b\\\\", "tel_fono": 5550101, "raz_n_social": "Pe\\u00f1a", "": ""}',
        '{"horario":"first","horario":"","c_digo_postal":"","c_digo_postal":"06700"}',
        ' {"nombre_entidad" : "=", "correo_electr_nico":null, "n":{"horario":"x"}, "l":["a"]} ',
    ],
}

HREFS = [
    *(
        None,
        "",
        "#top",
        "?a=1",
        "..",
        "./",
        "../../../x/./y/..",
        "a b.pdf",
        "mailto:a@x.example",
    ),
    *(
        "//mirror.example",
        "javascript:go('../x')",
        "/x?f=" + FOLDER + "padron_09_2024_csv.zip",
    ),
    *(f"{FOLDER}padron_09_{date}_csv.zip" for date in (*DATES[:3], "2024", "2024_05")),
    *(
        f"..{FOLDER}PADRON_31-33_20240511_CSV.ZIP{suffix}"
        for suffix in ("", "?v=1", "#a?b")
    ),
    *(
        f"{FOLDER}padron_{name}.zip"
        for name in ("9_2024_csv", "1-3_2024_csv", "09_2024_shp")
    ),
]

HEADERS = [
    [],
    ["id", "nom_estab", "codigo_act", "cve_ent", "entidad"],
    ["ENTIDAD", " Cve Ent ", "CodigoDeActividad", "Nom-Estab", "ID", "per ocu"],
    [
        "id",
        "correo_e",
        "Correo Electronico",
        "correoelec",
        "",
        None,
        "#",
        "Código Postal",
    ],
    ["id", "federation", "source_file", "raw_extra_json", "nom_estab"],
    ["raw_extra_json", "municipo", "id", "id"],
]
CELLS = [
    None,
    "",
    "NA",
    " NA",
    "na",
    "null",
    "09",
    "100",
    "101",
    "900",
    'a"b\\c',
    "é\n\t😀",
]


def _build_establishments(rng: random.Random) -> list[dict]:
    def sample_coordinates() -> tuple:
        if rng.random() < 0.25:
            return rng.choice(
                [
                    (None, None),
                    ("0", "0"),
                    ("-99.1", "19.4"),
                    ("19,4", "-99.1"),
                    ("1.9e1", "-99"),
                ]
                + [
                    ("14", "-119"),
                    ("33.0", "-86.00"),
                    ("19.", "-99"),
                    ("019.29", "-99.07"),
                ]
                * 2
            )
        scale = rng.choice([0.0003, 0.002, 0.02])
        return tuple(
            f"{centre + rng.randint(-6, 6) * scale:.7f}" for centre in (19.29, -99.07)
        )

    rows = [
        dict.fromkeys(CANONICAL_COLUMNS)
        | {name: rng.choice(values) for name, values in VALUES.items()}
        | dict(zip(("latitud", "longitud"), sample_coordinates()))
        for _ in range(1200)
    ]
    reruns = [
        row | {"extraction_ts": rng.choice(VALUES["extraction_ts"])}
        for row in rows[:100]
    ]
    conflicts = [
        row | {"per_ocu": rng.choice(VALUES["per_ocu"])} for row in rows[80:300]
    ]
    return rows + reruns + conflicts + rows[:20] + _build_linked_chains()


def _build_linked_chains() -> list[dict]:
    """Build chains of IDs, all from one year and source file, in which only adjacent IDs share a match key."""
    return [
        dict.fromkeys(CANONICAL_COLUMNS)
        | LINEAGE
        | {"id": f"{group}-{n}", "federation": "15", "clee": f"{group}-{n + offset}"}
        | ({"telefono": f"55555501{group}{n + offset}"} if (n + offset) % 2 else {})
        | ({} if (n + offset) % 2 else {"correoelec": f"{group}{n + offset}@x.example"})
        for group, length in enumerate((2, 3, 5))
        for n in range(length)
        for offset in (0, 1)
    ]


def _build_page_anchors(rng: random.Random) -> list[dict]:
    rows = []
    for visit_id in range(30):
        page_url = rng.choice([HOST, f"{HOST}/a/index.html?t=1#x", f"{HOST}/a/"])
        visit = {"visit_id": visit_id, "page_url": page_url}
        visit["seen_at"] = START + timedelta(days=rng.randrange(6))
        for pos in range(rng.choice([1, 1, 12])):
            text = rng.choice([None, "", "\u00a0", " Norte\n", "CSV"])
            rows.append(
                visit | {"pos": pos, "href": rng.choice(HREFS), "link_text": text}
            )
    return rows + rows[:25]


def _build_raw_files(rng: random.Random) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "source_file": rng.choice([*FILES[:4], "new-1.zip", "new-2.zip"]),
            "federation": rng.choice(["09", "15"]),
            "snapshot_period": rng.choice(["2015", "2022", "2024", "corte b"]),
            "staged_at": START + timedelta(days=rng.randrange(3)),
            "header_cells": HEADERS[file_id % len(HEADERS)],
        }
        for file_id in range(20)
    ]


def _build_raw_rows(rng: random.Random) -> list[dict]:
    def sample_cell() -> str | None:
        return rng.choice(CELLS) if rng.random() < 0.7 else str(rng.randrange(150, 200))

    return [
        {
            "file_id": file_id,
            "row_no": row_no,
            "cells": [sample_cell() for _ in range(rng.randrange(10))],
        }
        for file_id in range(2, 22)
        for row_no in range(1, rng.choice([1, 5, 15]))
    ]


def _build_run_reports(rng: random.Random) -> list[dict]:
    source_files = [
        None,
        *FILES[:3],
        FILES[0].replace("data/downloads/", "https://"),
        "http://other.zip",
    ]

    def build_file_report() -> dict:
        return {
            "source_file": rng.choice(source_files),
            "written_rows": rng.choice([None, 0, 3, 40]),
            "errors": rng.choice(
                [None, [], [], ["timeout"], ["bad zip", "more"], [None]]
            ),
        }

    rows = []
    for run_id in range(60):
        started_at = START + timedelta(
            hours=rng.choice([0, 5, 6, 30, 78, 999, 5000, 9000, 9800])
        )
        duration_us = rng.choice(
            [None, 0, -5, 1500, 120_000, 3600 * 10**6, 40 * 3600 * 10**6]
        )
        n_processed, n_expected = rng.choice(
            [(0, 0), (1, 32), (1, 160), (9, 10), (8, 10), (3, 3)]
        )
        rows.append(
            dict.fromkeys(
                ("discovered_links", "selected_links", "expected_files"), n_expected
            )
            | dict.fromkeys(("downloaded_files", "processed_files"), n_processed)
            | dict.fromkeys(("total_rows", "written_rows"), rng.randrange(99))
            | {
                "run_id": run_id,
                "started_at": started_at,
                "finished_at": (
                    None
                    if duration_us is None
                    else started_at + timedelta(microseconds=duration_us)
                ),
                "file_reports": [build_file_report() for _ in range(rng.randrange(4))],
                "errors": rng.choice([[], ["one"]]),
            }
        )
    rows[0]["file_reports"].append(
        LINEAGE | {"written_rows": len(_build_linked_chains())}
    )
    return rows + rows[:10]


def _build_portal_archives() -> list[dict]:
    data_member = ("data.csv", HEADER + "1,CAFÉ,461110,09,Norte\n2,NA,,9\n2,NA,,9\n")
    quoted_csv = 'ID,"Nom Estab",Extra,extra\r\n\r\n"1","a,""b""\r\nc",5" pipe,\x85\r\n""\r\n \r\n3,"x"y'
    bodies = {
        "01_2024": build_zip(
            data_member,
            ("diccionario_de_datos.csv", "name,type\nid,x\nID,x\ncorreo_e\n"),
        ),
        "02_20052024": build_zip(
            ("z/", ""), ("b.csv", "x\n"), ("Z.CSV", quoted_csv), ("Z.CSV", "y\n")
        ),
        "03_1124": build_zip(
            ("METADATOS_PADRON.txt", " Identifier: Corte-B.1\r\nmore"), data_member
        ),
        "04_1124": build_zip(
            data_member,
            ("metadatos_padron.txt", "Identifier:\n"),
            ("metadatos_padron2", "x"),
        ),
        "05_1124": build_corrupt_zip(
            ("metadatos_padron.txt", "FLIP"),
            data_member,
            ("diccionario_de_datos.csv", "FLIP"),
        ),
        "06_1124": build_zip(
            ("metadatos_padron", "(corte/ñ)"), data_member, compression=ZIP_BZIP2
        ),
        "07_2024": build_zip(
            ("data.csv", HEADER), ("Diccionario_de_Datos/a.csv", "name\n")
        ),
        "08_2024": build_zip(("data.csv", ("\ufeff" + HEADER + "1,CAFÉ\n").encode())),
        "09_2024": b"",
        "09_2025": build_zip(data_member)[:-30],
        "10_2024": build_zip(),
        "11_2024": build_zip(
            ("diccionario_de_datos.csv", "name\nid\n"), ("map.shp", "x")
        ),
        "12_2024": build_zip(("data.csv", "")),
        "13_2024": build_zip(("data.csv", "\n\r\n")),
        "14_2024": build_zip(("data.csv", HEADER + "1,A\n1,2,3,4,5,6")),
        "15_2024": build_zip(("data.csv", HEADER + '1,A\n2,"open\n3,B\n')),
        "15_2025": build_zip(("data.csv", "federation,id,raw_extra_json\n99,1,{}\n")),
        "16_2024": build_corrupt_zip(("data.csv", HEADER + "1,2,3,4,5,6\nFLIP\n")),
        "31-33_2024_05": build_zip(
            data_member, ("diccionario_de_datos.csv", 'name\n"open\n')
        ),
        "17_2024": build_zip(data_member),
    }
    failing_requests = {"01_2024": 2, "03_1124": -1, "07_2024": 1, "17_2024": 3}
    names_by_url = {f"{HOST}{FOLDER}padron_{name}_csv.zip": name for name in bodies}
    names_by_url |= {
        f"https://mirror.example{FOLDER}padron_01_2024_csv.zip": "02_20052024"
    }
    names_by_url |= {
        f"{HOST}/2019/{name}": "03_1124"
        for name in ("todo%20el pais.zip", "_x.zip", "..")
    }
    return [
        {
            "url": url,
            "modified_at": None if i % 3 == 0 else START + timedelta(days=i % 2),
            "failing_requests": failing_requests.get(name, 0),
            "body": bodies[name],
        }
        for i, (url, name) in enumerate(names_by_url.items())
    ]


def _build_catalog_pages(urls: list[str]) -> list[dict]:
    broken_href = f"{FOLDER}padron_09_2011_csv.zip"
    hidden_anchor = f'<a href="{FOLDER}padron_32_2011_csv.zip">hidden</a>'
    pages = {
        7: "<span id=badge_padron> +23 </span>"
        + "".join(f'<a href="{u}">first</a>' for u in urls),
        -2: f"""<!-- {hidden_anchor} --><SCRIPT>'{hidden_anchor}'</SCRIPT><span id='badge_padron'><b>5</b></span>
            <A title='a > b' HREF = '{urls[0]}?v=1&amp;w=2'>one &amp;lt; <i>two</i>&nbsp;
            <a href=..{broken_href}>dead</a><a href="{urls[0]}#x"></a><a href="">none</a>""",
        9: f'<span id="badge_padron">1.5</span><a href="{urls[1]}"> last ',
        10: '<span id="badge_padron">-4</span>',
        11: '<span id="badge_padron">3</span>',
        12: None,
        13: "",
    }
    return [
        {
            "page_id": page_id,
            "url": f"{HOST}/a/index.html?t=1",
            "fetched_at": START,
            "html": html,
        }
        for page_id, html in pages.items()
    ]


def build(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    archives = _build_portal_archives()
    return {
        "catalog_pages": _build_catalog_pages([archive["url"] for archive in archives]),
        "page_anchors": _build_page_anchors(rng),
        "portal_archives": archives,
        "column_aliases": [
            {"alias_name": alias, "canonical_name": name}
            for alias, name in DEFAULT_ALIASES.items()
        ],
        "raw_files": _build_raw_files(rng),
        "raw_rows": _build_raw_rows(rng),
        "establishments": _build_establishments(rng),
        "run_reports": _build_run_reports(rng),
        "customer": [
            {"c_custkey": 1, "c_name": "NA", "c_acctbal": -0.5},
            {"c_custkey": 2},
        ],
    }


def write(output_dir: Path, tables: dict[str, list[dict]], like: str) -> str:
    """Write each table as Parquet, using the schema of the matching table in the ``like`` directory."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
