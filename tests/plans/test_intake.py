"""Tests for file ingestion. All files, including the corrupt ones, are synthetic."""

import sqlite3
from contextlib import closing
from datetime import datetime
from decimal import Decimal

import pytest

from curul.operators.constraints import ValidationError
from curul.plans.intake import DELIVERED_FILES_SCHEMA, intake, intake_folder
from curul.sources.raw import SCHEMAS, RawData
from tests.comparison import assert_rows
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently

RECEIVED_AT = datetime(2026, 1, 2, 3, 4, 5)


def make_sqlite_file(**tables: list[tuple]) -> bytes:
    """Return a serialized SQLite database. The first row of each table is its header."""
    with closing(sqlite3.connect(":memory:")) as connection:
        for name, (header, *rows) in tables.items():
            connection.execute(f"CREATE TABLE {name} ({', '.join(header)})")
            connection.executemany(
                f"INSERT INTO {name} VALUES ({', '.join('?' * len(header))})", rows
            )
        return connection.serialize()


VALID_FILES = {
    "candidatos-andino.db": make_sqlite_file(
        candidato=[
            ("id_dni", "hoja_vida_id", "foto", "fuente"),
            ("007", 1, b"\xff", "x"),
            ("", None, None, None),
        ],
        educacion=[("hoja_vida_id", "concluyo"), (1, 1)],
        bien_inmueble=[("auto_valuo", "valor"), (10.499, 1), (7, 1)],
    ),
    "proyectos-ley.db": make_sqlite_file(
        proyecto_ley=[("id",), ("b1",), ("b2",), (None,)],
        iniciativa_agrupada=[
            ("proyecto_ley_id", "iniciativa_agrupada"),
            *[("b1", "b3"), ("b9", "b1"), ("b1", None), ("b1", "b2")],
        ],
    ),
    "asistencias-votaciones.db": make_sqlite_file(
        votacion_resultado=[("fecha", "si", "no"), ("31/02", 70, None)]
    ),
    "experiencia.csv": b'any header\r\n-01,"1",\r\n',
    "hojas/main/año 1+.csv": b'id,note\n1,"a\nb",surplus\n2\n\n',
}
INVALID_FILES = [
    ("plenos.db", None),
    ("plenos.db", b""),
    ("plenos.db", b"<html>Not found</html>"),
    ("plenos.db", make_sqlite_file(plenos=[("paginas",), (1,), ("2",)])),
    ("plenos.db", make_sqlite_file(plenos=[("paginas",), (2**31,)])),
    ("plenos.db", make_sqlite_file(plenos=[("titulo",), (5,)])),
    ("militancia-andino.db", make_sqlite_file(afiliacion=[("vigente",), (2,)])),
    ("candidatos-andino.db", make_sqlite_file(ingreso=[("total",), (1e13,)])),
    (
        "proyectos-ley.db",
        make_sqlite_file(iniciativa_agrupada=[("proyecto_ley_id",), (1,)]),
    ),
    ("electos.csv", b"header\n1,a,b\n2,a\n"),
    ("electos.csv", b'header\n"",a,b\n'),
    ("electos.csv", "header\n1,ñ,b\n".encode("latin-1")),
    ("hojas/main/notes.csv", b'"cut off'),
]
UNRECOGNIZED_FILES = [(None, b"a"), ("LEEME.txt", None), ("hojas/notes.csv", b"a")]


def write_delivery_table(frame, folder, files: list[tuple]) -> str:
    rows = [(file_id, *file, RECEIVED_AT) for file_id, file in enumerate(files)]
    frame(DELIVERED_FILES_SCHEMA, rows).write.parquet(f"{folder}/entrega.parquet")
    return str(folder)


def test_loads_valid_files_into_raw_tables_and_rejects_invalid_files_entirely(
    spark, frame, warehouse, tmp_path
):
    report = intake(
        spark,
        write_delivery_table(
            frame, tmp_path, [*INVALID_FILES, *UNRECOGNIZED_FILES, *VALID_FILES.items()]
        ),
        warehouse.folder.path,
    )
    outcomes = ["rejected"] * len(INVALID_FILES) + ["ignored"] * len(UNRECOGNIZED_FILES)
    assert_rows(
        report.filter("outcome != 'loaded'"),
        [(*outcome, *[None] * 4) for outcome in enumerate(outcomes)],
    )
    assert_rows(
        warehouse.read("rejected_file").dropna().select("archivo_id"),
        zip(range(len(INVALID_FILES))),
    )
    declarations = report.filter("table_name = 'declaracion'")
    assert_rows(
        declarations.selectExpr(
            "fields[1]", "fields[5]", "fields[6]", "items", "recibido"
        ),
        [
            ("educacion", "true", None, None, None),
            *(("bien_inmueble", None, n, None, None) for n in ("10.50", "7.00")),
        ],
    )

    raw = RawData(spark, warehouse.folder.path)
    assert (
        sum(raw[name].count() for name in SCHEMAS)
        == report.filter("outcome = 'loaded'").count()
        == 14
    )
    candidates = raw["candidato"].select("fuente", "hoja_vida_id", "id_dni")
    assert_rows(candidates, [("andino", 1, "007"), ("andino", None, "")])
    assert_rows(
        raw["declaracion"].selectExpr("bool_or(concluyo)", "sum(valor)"),
        [(True, Decimal("17.50"))],
    )
    experience = raw.side_file("experiencia").select(
        "hoja_vida_id", "experiencia_privada", "experiencia_publica"
    )
    assert_rows(experience, [(-1, 1, None)])
    bills = raw["proyecto_ley"].select("id", "iniciativas_agrupadas")
    assert_rows(bills, [("b1", ["b3", None, "b2"]), ("b2", []), (None, [])])
    results = raw["acta_resultado"].select("tipo", "fecha", "votos_si", "recibido")
    assert_rows(results, [("votacion", "31/02", 70, RECEIVED_AT)])
    assert_rows(
        raw.sheets.table("main", "año 1+"),
        [(2, "1", "a\nb"), (3, "2", None), (4, None, None)],
    )


def test_strict_mode_publishes_nothing_if_any_file_is_rejected(
    spark, frame, warehouse, tmp_path
):
    with pytest.raises(ValidationError, match="not CSV"):
        intake(
            spark,
            write_delivery_table(
                frame, tmp_path, [*VALID_FILES.items(), INVALID_FILES[-1]]
            ),
            warehouse.folder.path,
            strict=True,
        )
    assert not warehouse.current()


def test_intake_folder_loads_same_row_count_as_delivery_table(
    spark, warehouse, tmp_path
):
    for name, content in VALID_FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    report = intake_folder(spark, str(tmp_path), warehouse.folder.path, strict=True)
    assert_rows(report.groupBy("outcome").count(), [("loaded", 14)])
