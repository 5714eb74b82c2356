"""Test each job on a small synthetic dataset against hand-computed results."""

import math
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

import pytest

from rollbook.cli import discover_jobs
from tests.support import odd_tables
from tests.support.builders import LINEAGE
from tests.support.compare import assert_same_rows


class Case(NamedTuple):
    """A job's input tables and expected rows. ``where`` optionally filters the output before comparison."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    where: str = "true"


SHOP, CAFE = "461110", "722511"
LOADED = LINEAGE["extraction_ts"]
LATER = "2020-07-01T00:00:00+00:00"
METRES_PER_DEGREE = 6_371_000 * math.pi / 180
PORTAL = "https://portal.example/contenidos/masiva/padron/2024/"
NINE = f"{PORTAL}padron_09_2024_csv.zip"
FIFTEEN = f"{PORTAL}padron_15_20240520_csv.zip"


def make_timestamp(day, hours=0):
    return datetime(2020, 6, day, tzinfo=UTC) + timedelta(hours=hours)


def row(key, period=2020, **values):
    return LINEAGE | {"id": key and str(key), "snapshot_period": str(period)} | values


def at(key, lat, period=2020, lon="-99.1", **values):
    return row(
        key,
        period,
        **{"latitud": lat, "longitud": lon, "cve_ent": "09", "cve_mun": "1"} | values,
    )


def stored(*rows):
    return {"establishments": list(rows)}


def run(
    run_id,
    started_at,
    duration_seconds=60,
    expected_files=1,
    processed_files=1,
    files=(),
):
    file_reports = [
        {"source_file": name, "written_rows": n_rows, "errors": errors}
        for name, n_rows, errors in files
    ]
    finished_at = duration_seconds and started_at + timedelta(seconds=duration_seconds)
    totals = {
        "expected_files": expected_files,
        "processed_files": processed_files,
        "written_rows": 10 * processed_files,
    }
    return {
        "run_id": run_id,
        "started_at": started_at,
        "finished_at": finished_at,
        "file_reports": file_reports,
        "errors": [],
    } | totals


def build_page_anchors(visit_id, *hrefs, text=None):
    page = {
        "visit_id": visit_id,
        "page_url": f"{PORTAL}index.html",
        "seen_at": make_timestamp(visit_id),
        "link_text": text,
    }
    return [page | {"pos": pos, "href": href} for pos, href in enumerate(hrefs)]


HISTORY = stored(
    *(
        row(key, year, nom_estab=name, codigo_act=activity, per_ocu=f"{size} o mas")
        for key, year, name, activity, size in [
            (1, 2020, "A", SHOP, 0),
            (1, 2021, " a ", SHOP, 6),
            (1, 2022, "B", SHOP, 6),
            (2, 2020, "C", CAFE, 0),
            (2, 2022, "C", CAFE, 0),
            (3, 2020, "D", SHOP, 0),
            (3, 2021, "D", SHOP, 0),
            (None, 2021, "E", SHOP, 0),
            (4, "corte a", "F", SHOP, 0),
        ]
    )
)
PAGE_ANCHOR_TABLES = {
    "page_anchors": build_page_anchors(1, NINE, NINE)
    + build_page_anchors(2, "padron_15_20240520_csv.zip", "../a b/", text=" Map ")
}
STAGING_TABLES = {
    "column_aliases": [{"alias_name": "nombre", "canonical_name": "nom_estab"}],
    "raw_files": [
        {
            "file_id": file_id,
            "source_file": name,
            "federation": "15",
            "snapshot_period": period,
            "staged_at": make_timestamp(file_id),
            "header_cells": cells,
        }
        for file_id, name, period, cells in [
            (1, "a.zip", "2021", ["ID", "Nombre", "Teléfono", "nom estab"]),
            (2, "b.zip", "2023", ["id", "nombre", "NOMBRE", "Teléfono"]),
        ]
    ],
    "raw_rows": [
        {"file_id": 1, "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(
            [["1", "OLD", "NA", "x"], ["3", "NEW"], ["9", "na", "", "y"]], 1
        )
    ],
}
MISSING_COLUMNS = ("codigo_act", "cve_ent", "entidad")
UNKNOWN_COLUMNS = ("nom_estab__2", "tel_fono")

CASES = {
    "business_demography": Case(
        HISTORY,
        [
            (2021, "09", "46", 2, 0, 0, 0.0),
            (2021, "09", "72", 0, 0, 1, None),
            (2022, "09", "46", 1, 0, 1, 0.0),
            (2022, "09", "72", 1, 1, 0, 1.0),
        ],
    ),
    "cohort_survival": Case(
        HISTORY,
        [
            (2020, "46", 2020, 2, 2, 1.0),
            (2020, "46", 2021, 2, 2, 1.0),
            (2020, "46", 2022, 2, 1, 0.5),
        ]
        + [(2020, "72", year, 1, 1, 1.0) for year in (2020, 2021, 2022)],
    ),
    "size_band_transitions": Case(
        HISTORY, [(2021, 0, 0, 1, 0.5), (2021, 0, 6, 1, 0.5), (2022, 6, 6, 1, 1.0)]
    ),
    "establishment_history": Case(
        HISTORY,
        [
            ("1", 1, "A", SHOP, 0, 2020, 2020, 2021),
            ("1", 2, "A", SHOP, 6, 2021, 2021, 2022),
            ("1", 3, "B", SHOP, 6, 2022, 2022, None),
            ("2", 1, "C", CAFE, 0, 2020, 2022, None),
            ("3", 1, "D", SHOP, 0, 2020, 2021, None),
        ],
    ),
    "snapshot_change_feed": Case(
        HISTORY,
        [
            (2021, "1", "changed", "A", "A", SHOP, SHOP, 0, 6),
            (2021, "2", "removed", "C", None, CAFE, None, 0, None),
            (2022, "1", "changed", "A", "B", SHOP, SHOP, 6, 6),
            (2022, "2", "added", None, "C", None, CAFE, None, 0),
            (2022, "3", "removed", "D", None, SHOP, None, 0, None),
        ],
    ),
    "snapshot_row_counts": Case(
        stored(
            row(1),
            row(1, extraction_ts=LATER),
            row(None, source_file="b.zip"),
            row(1, "x"),
        ),
        [("2020", "09", 3, 1, 2, 3), ("x", "09", 1, 1, 1, 1)],
    ),
    "snapshot_coverage": Case(
        stored(
            row(1), row(2), row(1, 2021), row(1, 2021), row(3, 2021, federation="15")
        ),
        [
            ("09", 2020, 2, None, "ok"),
            ("09", 2021, 1, 2, "swing"),
            ("15", 2020, 0, None, "missing"),
            ("15", 2021, 1, 0, "ok"),
        ],
    ),
    "field_change_rates": Case(
        HISTORY,
        [
            (2021, "nom_estab", 2, 1, 0, 0, 0.5),
            (2021, "per_ocu", 2, 1, 0, 0, 0.5),
            (2022, "nom_estab", 1, 1, 0, 0, 1.0),
        ],
        where="change_rate > 0",
    ),
    "route_snapshot_tables": Case(
        stored(row(1, "corte a"), row(1, "corte_a"), row(1, "?"), row(1, "y" * 140)),
        [
            ("padron_corte_a", 2, "corte a|corte_a"),
            ("padron_unknown", 1, "?"),
            ("padron_" + "y" * 140, 1, "y" * 140),
        ],
    ),
    "chain_footprint": Case(
        stored(
            row(1, raz_social="Sol, S.A."),
            row(1, 2021, raz_social="SOL SA", cve_ent="9", cve_mun="1"),
            row(2, 2021, raz_social="sol  s.a", cve_ent="15"),
            row(3, 2021, raz_social="SÓL SA"),
        ),
        [(2021, "SOL SA", 2, 2, 1, 1)],
    ),
    "contact_coverage": Case(
        stored(
            row(1, telefono="0555550101.0", www="a.example"),
            row(2, correoelec=" a@b.example "),
            row(3, telefono="55501", correoelec="a@@b.example", www="none"),
            row(4),
        ),
        [(2020, None, None, 4, 1, 1, 1, 0.5)],
    ),
    "place_sector_rollup": Case(
        stored(
            row(1, cve_ent="9", cve_mun="1", per_ocu="6 a 10"),
            row(2, cve_ent="9", codigo_act=SHOP),
        ),
        [
            (2020, "country", True, None, None, None, 2, 6),
            (2020, "state", True, 9, None, None, 2, 6),
            (2020, "municipality", True, 9, 1, None, 1, 6),
            (2020, "municipality", True, 9, None, None, 1, 0),
        ],
        where="all_sectors",
    ),
    "top_activities_per_municipality": Case(
        stored(
            *(
                row(key, cve_ent="9", cve_mun=municipality, codigo_act=activity)
                for key, municipality, activity in [
                    (1, "1", CAFE),
                    (2, "1", SHOP),
                    (3, "2", SHOP),
                    (4, "2", SHOP),
                ]
            )
        ),
        [
            (2020, 9, 1, 1, SHOP, 1, 2 / 3),
            (2020, 9, 1, 2, CAFE, 1, 2.0),
            (2020, 9, 2, 1, SHOP, 2, 4 / 3),
        ],
    ),
    "activity_colocation": Case(
        stored(
            *(
                row(
                    1,
                    cve_ent="9",
                    cve_mun="1",
                    cve_loc="1",
                    ageb="A",
                    manzana=str(block),
                    codigo_act=activity,
                )
                for activity, blocks in [
                    (SHOP, range(8)),
                    (SHOP, range(2)),
                    (CAFE, range(3, 10)),
                ]
                for block in blocks
            )
        ),
        [(SHOP, CAFE, 5, 5 / 8, 5 / 8 / 0.7)],
    ),
    "density_grid": Case(
        stored(
            at(1, "19.40", codigo_act=CAFE),
            at(2, "19.409", codigo_act=SHOP),
            at(3, "19.41", lon="-99.101"),
            at(4, "19.43"),
        ),
        [
            (2020, 1940, -9910, 2, 3, "46"),
            (2020, 1941, -9911, 1, 3, None),
            (2020, 1943, -9910, 1, 1, None),
        ],
    ),
    "relocations": Case(
        stored(
            at(1, "19.000", 2016),
            at(1, "19.002", 2017),
            at(1, "0", 2018),
            at(1, "20.002", 2020, cve_ent="15"),
        ),
        [("1", 2020, 2017, METRES_PER_DEGREE, 9, 15)],
    ),
    "impute_missing_points": Case(
        stored(
            *(
                at(key, lat, cve_loc=locality)
                for key, lat, locality in [
                    (1, "19", "1"),
                    (2, "20", "1"),
                    (3, "30", "2"),
                ]
            ),
            *(at(4, None, cve_loc="1"), at(5, "x"), at(6, None, cve_mun="2")),
        ),
        [
            (2020, "4", "locality", 2, 19.5, -99.1),
            (2020, "5", "municipality", 3, 20.0, -99.1),
            (2020, "6", None, 0, None, None),
        ],
    ),
    "coordinate_outliers": Case(
        stored(at(1, "18.9"), at(2, "19"), at(3, "20"), at(3, "20.0", 2021)),
        [("3", 9, 1, 20.0, -99.1, METRES_PER_DEGREE)],
    ),
    "nearest_competitor": Case(
        stored(
            *(
                at(key, lat, codigo_act=SHOP)
                for key, lat in [(1, "19"), (2, "19"), (3, "19.005"), (4, "19.02")]
            )
        ),
        [
            (2020, "1", 2, "2", 0.0),
            (2020, "2", 2, "1", 0.0),
            (2020, "3", 2, "1", METRES_PER_DEGREE / 200),
            (2020, "4", 0, None, None),
        ],
    ),
    "commercial_districts": Case(
        stored(
            *(
                at(key, lat)
                for key, lat in enumerate(
                    ["19.001", "19", "19", "19", "18.999", "19.003"], 1
                )
            )
        ),
        [(2020, key, key in "234", "2") for key in "12345"]
        + [(2020, "6", False, None)],
    ),
    "near_duplicate_establishments": Case(
        stored(
            *(
                at(key, lat, nom_estab=name)
                for key, lat, name in [
                    (1, "19", "ábcde"),
                    (2, "19.0005", "ABCDEFG"),
                    (3, "19", "ABCDX"),
                    (4, "19.002", "ABCDE"),
                ]
            )
        ),
        [(2020, "1", "2", 0.6, METRES_PER_DEGREE / 2000)],
    ),
    "link_establishment_identities": Case(
        stored(
            row(3, 2018, clee="k"),
            row(2, 2019, clee=" K"),
            row(2, "x", clee="L"),
            row(10, "x", clee="L"),
            row(4, "x"),
        ),
        [(key, "10", 3, 2018, 2019) for key in ("10", "2", "3")]
        + [("4", "4", 1, None, None)],
    ),
    "contact_networks": Case(
        stored(
            row(1, telefono="(55) 5555-0101"),
            row(2, telefono="5555550101.0", correoelec="A@b.example"),
            row(3, telefono="0000000000", correoelec="a@B.example"),
            row(4, telefono="0000000000"),
        ),
        [("1", "1", 3), ("2", "1", 3), ("3", "1", 3), ("4", "4", 1)],
    ),
    "column_profile": Case(
        stored(*(row(1, nom_estab=name) for name in ["ñb", "ñb", "a", "a", " ", None])),
        [
            ("2020", "nom_estab", 6, 1, 1, 3, 2, "a", 2),
            ("2020", "www", 6, 6, 0, 0, None, None, 0),
        ],
        where="column_name IN ('nom_estab', 'www')",
    ),
    "extra_column_inventory": Case(
        stored(
            *(
                row(1, raw_extra_json=text)
                for text in [
                    '{"a": 0, "b": "x", "b": ""}',
                    '{"\\u0061":null}',
                    '{"a"',
                    None,
                ]
            )
        ),
        [("2020", "a", 2, 1, 1), ("2020", "b", 1, 0, 1), ("2020", None, 1, 0, 1)],
    ),
    "conflicting_ids": Case(
        stored(
            row(1, www="a"),
            row(1, www="a"),
            row(1, nom_estab="B"),
            row(2),
            row(2),
            row(3),
            row(3, extraction_ts=LATER),
        ),
        [
            ("a.zip", LOADED, "1", 3, 2, "nom_estab,www"),
            ("a.zip", LOADED, "2", 2, 1, ""),
        ],
    ),
    "code_name_dimensions": Case(
        stored(
            row(1, cve_ent="09", entidad="norte ", cve_mun="015", municipio="B"),
            row(1, cve_ent="9.0", entidad="NORTE", cve_mun="15", municipio="A"),
            row(1, cve_ent="9", entidad="NÓRTE", codigo_act=SHOP),
        ),
        [
            ("state", "9", "NORTE", 3, 2, 2 / 3),
            ("municipality", "9-15", "A", 2, 2, 0.5),
        ],
    ),
    "compact_snapshots": Case(
        stored(
            row(None),
            row(None),
            row(None, extraction_ts=LATER),
            row(None, source_file="b.zip"),
        ),
        [
            (None,) * 42
            + ("2020", source_file, "09", "v1", extraction_ts, None, n_rows)
            for source_file, extraction_ts, n_rows in [
                ("a.zip", LATER, 3),
                ("b.zip", LOADED, 1),
            ]
        ],
    ),
    "repair_numeric_codes": Case(
        stored(
            row(
                1,
                cve_ent="9.0",
                cve_mun="015",
                cve_loc="12345",
                manzana=" 1",
                cod_postal="100",
            )
        ),
        [("1", "a.zip", "09", "015", "12345", " 1", "00100", None, 2)],
    ),
    "repair_garbled_text": Case(
        stored(row(1, nom_estab="NIÃ±O", entidad="CAFÉ"), row(1, nom_estab="NIÃ±O")),
        [("nom_estab", "NIÃ±O", "NIñO", 2)],
    ),
    "promote_extra_columns": Case(
        stored(
            row(
                1,
                entidad="Sur",
                raw_extra_json='{"horario":"9-5","tel_fono":5,"nombre_entidad":"X","c_digo_postal":"01"}',
            )
        ),
        [("1", "a.zip", LOADED, None, "01", None, None, "Sur", "9-5", 2, "v2")],
    ),
    "reroute_misdated_snapshots": Case(
        stored(
            row(1, 2005, source_file="p_20052019_csv.zip"),
            row(1, source_file="p_20200519_/p_99999999_csv.zip"),
        ),
        [
            ("p_20052019_csv.zip", "2005", date(2019, 5, 20), "2019", True, 1),
            ("p_20200519_/p_99999999_csv.zip", "2020", None, "2020", False, 1),
        ],
    ),
    "typed_establishments": Case(
        stored(
            at(
                "007",
                "19.5",
                nom_estab=" a ",
                codigo_act=SHOP,
                entidad="Sur",
                fecha_alta="2019-05",
            ),
            row("x", "y"),
        ),
        [
            (
                "a.zip",
                7,
                "A",
                2020,
                SHOP,
                9,
                1,
                None,
                19.5,
                -99.1,
                date(2019, 5, 1),
                make_timestamp(1),
                "",
            ),
            (
                "a.zip",
                *[None] * 10,
                make_timestamp(1),
                "id,name,activity,state,state_name",
            ),
        ],
    ),
    "rollback_failed_loads": Case(
        stored(row(1), row(2), row(1, extraction_ts=LATER), row(1, source_file="b.zip"))
        | {
            "run_reports": [
                run(
                    1,
                    make_timestamp(1),
                    files=[("a.zip", 2, ["cut"]), ("b.zip", 1, [])],
                )
            ]
            * 2
        },
        [("a.zip", 3, 2, 1), ("b.zip", 1, 0, 1)],
    ),
    "reconcile_reports_with_store": Case(
        stored(row(1), row(1), row(1, source_file="b.zip"))
        | {
            "run_reports": [
                run(
                    1,
                    make_timestamp(1),
                    files=[
                        ("a.zip", 2, []),
                        ("c.zip", 5, []),
                        ("d.zip", None, ["gone"]),
                    ],
                )
            ]
            * 2
        },
        [
            ("a.zip", 2, 2, "match"),
            ("b.zip", 0, 1, "unreported"),
            ("c.zip", 5, 0, "lost"),
        ],
    ),
    "failing_file_streaks": Case(
        {
            "run_reports": [
                run(
                    n,
                    make_timestamp(n),
                    files=[
                        ("https://h/a" if n < 3 else "data/downloads/h/a", 0, errors),
                        ("b", 1, []),
                    ],
                )
                for n, errors in enumerate([["x"], ["y"], [], ["z", "more"]], 1)
            ]
        },
        [("h/a", 4, 3, 2, 1, make_timestamp(4), "z")],
    ),
    "run_completeness_trend": Case(
        {
            "run_reports": [
                run(1, make_timestamp(1), 10, 4, 3),
                *[run(2, make_timestamp(30, 23), 21, 4, 4)] * 2,
                run(3, make_timestamp(30, 24), None, 2, 0),
            ]
        },
        [
            (date(2020, 6, 1), 2, 1, 70, 0.875, 0.875, 15.5),
            (date(2020, 7, 1), 1, 1, 0, 0.0, 0.7, None),
        ],
    ),
    "write_run_reports": Case(
        {
            "run_reports": [
                run(1, make_timestamp(1), 0.5, 32, 1, [("b", 1, []), ("a", 1, [])])
            ]
            * 2
            + [run(2, make_timestamp(1), None, 0, 0)]
        },
        [
            (
                1,
                LOADED,
                "2020-06-01T00:00:00.500000+00:00",
                32,
                1,
                10,
                0.0313,
                2,
                0,
                "b",
            ),
            (2, LOADED, None, 0, 0, 0, 1.0, 0, 0, None),
        ],
    ),
    "stream_run_health": Case(
        {
            "run_reports": [run(1, make_timestamp(7, 23), 60, 9, 9)] * 2
            + [run(2, make_timestamp(8), None, 1, 0)]
        },
        [
            (make_timestamp(1), 1, 9, 9, 90, 0, False),
            *((make_timestamp(day), 2, 10, 9, 90, 1, False) for day in range(2, 8)),
            (make_timestamp(8), 1, 1, 0, 0, 1, True),
        ],
    ),
    "resolve_link_urls": Case(
        PAGE_ANCHOR_TABLES,
        [
            (2, 0, FIFTEEN, "padron_15_20240520_csv.zip"),
            (2, 1, PORTAL.replace("2024", "a b"), "a b"),
        ],
        where="visit_id = 2",
    ),
    "filter_archive_links": Case(
        PAGE_ANCHOR_TABLES, [(NINE, False, 2), (FIFTEEN, True, 1)]
    ),
    "tag_federation": Case(
        PAGE_ANCHOR_TABLES,
        [
            (1, 0, "09", "url"),
            (1, 1, "09", "url"),
            (2, 0, "15", "url"),
            (2, 1, "Map", "text"),
        ],
    ),
    "catalog_link_changes": Case(
        PAGE_ANCHOR_TABLES,
        [
            (f"{PORTAL}index.html", make_timestamp(1), 1, NINE, "added", None),
            (
                f"{PORTAL}index.html",
                make_timestamp(2),
                2,
                NINE,
                "removed",
                make_timestamp(1),
            ),
            (
                f"{PORTAL}index.html",
                make_timestamp(2),
                2,
                FIFTEEN,
                "added",
                make_timestamp(1),
            ),
        ],
    ),
    "backfill_manifest": Case(
        PAGE_ANCHOR_TABLES
        | stored(row(1, source_file=FIFTEEN.replace("https://", "data/downloads/")))
        | {"portal_archives": []},
        [(NINE, "09", make_timestamp(1), make_timestamp(1), 1, False)],
    ),
    "stream_new_links": Case(
        PAGE_ANCHOR_TABLES,
        [
            (NINE, "09", make_timestamp(1), make_timestamp(1), ""),
            (FIFTEEN, "15", make_timestamp(2), make_timestamp(2), "Map"),
        ],
    ),
    "resolve_headers": Case(
        STAGING_TABLES,
        [
            (1, 0, "ID", "id", "id", True),
            (1, 1, "Nombre", "nombre", "nom_estab", True),
            (1, 2, "Teléfono", "tel_fono", "tel_fono", False),
            (1, 3, "nom estab", "nom_estab", "nom_estab__2", False),
        ],
        where="file_id = 1",
    ),
    "normalize_header_names": Case(
        STAGING_TABLES, [("Teléfono", "tel_fono", 2)], where="n_files > 1"
    ),
    "schema_drift_report": Case(
        STAGING_TABLES,
        [
            (n, period, ",".join(MISSING_COLUMNS), ",".join(UNKNOWN_COLUMNS), 3, 2)
            for n, period in [(1, "2021"), (2, "2023")]
        ],
    ),
    "missing_required_columns": Case(
        STAGING_TABLES,
        [(1, "a.zip", name) for name in MISSING_COLUMNS],
        where="file_id = 1",
    ),
    "unknown_columns": Case(
        STAGING_TABLES,
        [(2, "b.zip", name) for name in UNKNOWN_COLUMNS],
        where="file_id = 2",
    ),
    "stream_schema_drift": Case(
        STAGING_TABLES,
        [
            (
                "missing" if name in MISSING_COLUMNS else "unknown",
                name,
                2,
                1,
                make_timestamp(1),
                make_timestamp(2),
            )
            for name in MISSING_COLUMNS + UNKNOWN_COLUMNS
        ],
    ),
    "header_layout_census": Case(
        STAGING_TABLES,
        [("id,nom_estab,nom_estab__2,tel_fono", 2, 3, 2, "2021", "2023", 40)],
    ),
    "suggest_header_aliases": Case(
        STAGING_TABLES,
        [
            ("nom_estab__2", 2, "nom_estab", 3, "nom_estab"),
            ("tel_fono", 2, "telefono", 1, "telefono"),
        ],
    ),
    "null_token_audit": Case(
        STAGING_TABLES,
        [("nom_estab__2", "(absent)", 1, 1, 1 / 3)]
        + [("tel_fono", token, 1, 1, 1 / 3) for token in ("NA", "", "(absent)")],
    ),
    "normalize_nulls": Case(
        STAGING_TABLES,
        [
            (1, 1, '["1","OLD",null,"x"]'),
            (1, 2, '["3","NEW"]'),
            (1, 3, '["9","na",null,"y"]'),
        ],
    ),
    "pack_extra_columns": Case(
        STAGING_TABLES,
        [(1, 1, '{"tel_fono":"","nom_estab__2":"x"}')],
        where="row_no = 1",
    ),
    "stamp_lineage": Case(
        STAGING_TABLES,
        [(1, "2021", "a.zip", "15", "v1", "2026-01-01T00:00:00+00:00", 3)],
    ),
    "append_table": Case(STAGING_TABLES, [("padron_2021", 3, 1)]),
    "append_parquet": Case(STAGING_TABLES, [("padron_2021", 3, 1)]),
    "union_snapshots": Case(
        STAGING_TABLES | HISTORY, [("2021", 6, 3, 3)], where="n_staged > 0"
    ),
    "replace_reissued_files": Case(
        STAGING_TABLES
        | stored(
            row(1), row(1, 2019, source_file="b.zip"), row(1, source_file="c.zip")
        ),
        [
            ("a.zip", "replaced", 1, 3, 3),
            ("b.zip", "replaced", 1, 0, 0),
            ("c.zip", "kept", 1, 1, 1),
        ],
    ),
    "upsert_current_registry": Case(
        STAGING_TABLES | HISTORY,
        [
            ("1", "stale", 2022, "09", "B", SHOP, "6 o mas"),
            ("2", "kept", 2022, "09", "C", CAFE, "0 o mas"),
            ("3", "updated", 2021, "15", "NEW", None, None),
            ("9", "inserted", 2021, "15", "na", None, None),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_expected_rows(spark, tmp_path, small_dir, name):
    case = CASES[name]
    result_df = discover_jobs()[name](
        spark, odd_tables.write(tmp_path, case.tables, like=small_dir)
    )
    assert_same_rows(result_df.filter(case.where), case.expected)
