"""Small raw tables covering edge cases: nulls, duplicates, ties, hot keys and misspelled values.

All names, identity numbers and corrupted strings are synthetic test data.
"""

import random
import unicodedata
from datetime import datetime, timedelta
from decimal import Decimal

from tests.raw_folders import make_sheet_rows

GIVEN_NAMES = ["Ana", "Ana María", "Íñigo", "Œlia", "Łuz", "Jo'el"]
SURNAMES = ["Río", "Straße", "Peña"]
PEOPLE = [
    (given, first, second)
    for given in GIVEN_NAMES
    for first, second in zip(SURNAMES, SURNAMES[1:])
]

DATES = [
    "2021-06-30",
    "2022-03-27",
    "2022-03-28",
    "2023-02-28",
    "2023-03-01",
    "2024-12-31",
    "2025-01-01",
    "2026-08-02",
]
BAD_DATES = [
    None,
    "",
    "2023-02-29",
    "28/03/2022",
    "2022-3-28",
    "2022-03-28 ",
    "2022-03-28\n",
    "0000-01-01",
]
TIMES = ["00:00:00", "02:30:00", "09:15:00", "09:15:01", "16:00:00", "23:59:59"]
BAD_TIMES = [None, "24:00:00", "09.15.00", "9:15:00"]
GROUP_CODES = ["AA", "AA", "AA", "BB", "BB", "OLD", "aa", "", None]
PARTIES = ["SOL", "SOL", "LUNA", "Luna", "MAR, TIERRA", "", None]
STATUSES = [
    "Presentado",
    "En comisión",
    "EN COMISION",
    "Dictamen",
    "Aprobado",
    " Publicado",
    "Perdido",
    "",
    None,
]
COMMITTEES = [
    "Agua",
    "agua;Sal",
    "Sal;;Agua;",
    "Agua;AGUA",
    " Sal",
    "Nadie",
    ";",
    "",
    None,
]
AMOUNTS = [
    "1,234.50",
    "No hay",
    "no",
    " 12 ",
    "-0.005",
    "1.",
    "9999999999.995",
    "9,999,999,999.99",
    "1e3",
    "",
    None,
]
UUIDS = [f"{digit * 8}-aaaa-bbbb-cccc-{digit * 12}" for digit in "123456"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all raw tables by sampling from the value pools above."""
    rng = random.Random(seed)

    def generate_rows(count: int, **pools: list) -> list[dict]:
        rows = [
            {column: rng.choice(pool) for column, pool in pools.items()}
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 8)

    tables = {
        **_make_candidate_tables(generate_rows),
        **_make_bill_tables(generate_rows),
        **_make_plenary_tables(generate_rows),
        "hoja_fila": _make_sheets(),
    }
    for name, rows in _make_regular_attendees().items():
        tables[name] += rows
    return tables


def _make_regular_attendees() -> dict[str, list[dict]]:
    """Build members who appear in every roll call and mostly agree, as random data lacks streaks, allies and near matches."""
    names = ["Eva", "Ivo", "Oto", "Ulla"]
    roll_call_times = [(day, time) for day in DATES for time in TIMES]
    roll_call_records = [
        {
            "congresista": f"Mar Sol, {name}",
            "fecha": day,
            "hora": time,
            "tipo": kind,
            "resultado": result,
        }
        for member_index, name in enumerate([*names, "Evaa"])
        for roll_call_index, (day, time) in enumerate(roll_call_times)
        for kind, result in (
            (
                "asistencia",
                "AUS" if roll_call_index % (2 * member_index + 3) else "PRE",
            ),
            ("votacion", "NO" if roll_call_index < member_index**2 else "SI"),
        )
    ]
    surnames = {"id_apellido_paterno": "Mar", "id_apellido_materno": "Sol"}
    members = [
        {"hoja_vida_id": cv_id, "id_nombres": name, **surnames}
        for cv_id, name in enumerate(names, 50)
    ]
    elected = [
        {"hoja_vida_id": member["hoja_vida_id"], "archivo": "electos"}
        for member in members
    ]
    return {
        "candidato": members,
        "antecedente": elected,
        "acta_congresista": roll_call_records,
    }


def _make_name_variants() -> list[str | None]:
    names = [f"{first} {second}, {given}" for given, first, second in PEOPLE]
    variants = [
        names[0].upper(),
        unicodedata.normalize("NFD", names[2]),
        f" {names[3]} , Dr.",
    ]
    return (
        [names[0]] * 6
        + names
        + variants
        + ["Río Strase, Ana", "Río Straße, María", "Río Ana Straße", ",", None]
    )


def _make_delivery_timestamps() -> list[datetime]:
    starts = (
        datetime(2022, 3, 27, 1, 30),
        datetime(2024, 12, 25),
        datetime(2025, 1, 1),
        datetime(2026, 2, 1),
    )
    delays = (
        timedelta(0),
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(hours=169, seconds=1),
    )
    return [start + delay for start in starts for delay in delays] + [
        datetime(1969, 12, 31)
    ]


def _make_candidate_tables(generate_rows) -> dict[str, list[dict]]:
    cv_ids = [1] * 8 + list(range(2, 30)) + [None]
    national_ids = [
        "007",
        "7",
        "8",
        "9",
        "10",
        "11",
        "12",
        "13",
        "1" * 19,
        "7 ",
        "٧",
        "",
        None,
    ]
    values = [
        Decimal(text)
        for text in ("0", "10.50", "10.50", "-3.25", "700.01", "9999999999.99")
    ] + [None]
    offices = [
        "CONGRESISTA DE LA REPÚBLICA",
        "PRIMER VICEPRESIDENTE DE LA REPÚBLICA",
        "SEGUNDO VICEPRESIDENTE",
    ]
    flags = [True, True, False, None]
    return {
        "candidato": generate_rows(
            90,
            hoja_vida_id=cv_ids[:-1],
            fuente=["congreso", "andino", "andino"],
            id_dni=national_ids,
            id_ce=["", "XY", None],
            id_nombres=GIVEN_NAMES + [None],
            id_apellido_paterno=SURNAMES[:2],
            id_apellido_materno=SURNAMES[1:] * 3 + [None],
            id_sexo=["F", "M", "f", None],
            postula_ubigeo=["0100", "100", "200", "999", "x", None],
            postula_distrito=["LIMA", "LIMA", "Lima", "SUR", None],
            postula_anio=[2021, 32768, None],
            posicion=[0, 1, 1, 2, 2, 3, 5, 6, None],
            cargo_nombre=offices
            + offices[:1] * 3
            + ["PARLAMENTO ANDINO", "congresista", None],
            org_politica_nombre=PARTIES,
            expediente_estado=["INSCRITO"] * 6
            + ["RENUNCIA", "IMPROCEDENTE", "retiro", None],
        ),
        "declaracion": generate_rows(
            300,
            hoja_vida_id=cv_ids + [99],
            seccion=[
                "educacion",
                "educacion",
                "ingreso",
                "bien_mueble",
                "bien_inmueble",
                "experiencia",
                "a/b",
            ],
            tipo=[
                "BASICA_PRIMARIA",
                "TECNICA",
                "UNIVERSITARIA",
                "POSTGRADO",
                "postgrado",
                None,
            ],
            descripcion=["", "nota", None],
            concluyo=flags,
            valor=values,
        ),
        "antecedente": generate_rows(30, hoja_vida_id=cv_ids[:-1], archivo=["electos"])
        + generate_rows(
            150,
            hoja_vida_id=cv_ids + [99],
            archivo=["experiencia", "sentencias", "data_ec", "data_ec", "otro"],
            experiencia_privada=[0, 1, 2, None],
            experiencia_publica=[0, 1, None],
            delito=['dijo "no", y\\', "a\r\nb", " c\n", "😀" * 64, "", None],
            procesos=[1, -32768, 40000, None],
            tipo=["Penal", "Civil", "penal", None],
            inmuebles_total=AMOUNTS,
            muebles_total=AMOUNTS,
            deuda_sunat=AMOUNTS,
            papeletas_sat=[0, 0, 2, -1, None],
            licencia_conducir=["vigente", "retenida", "Cancelada", "a,b", "", None],
            sancion_servir_registro=["No registra", "Sancionado", "", None, None],
            sancion_servir_institucion=["-", "😀", "Aduana", "", None],
        ),
        "militancia": generate_rows(
            150,
            dni=national_ids,
            registro=["afiliacion"] * 4 + ["proceso_electoral", "otro"],
            org_politica=PARTIES,
            afiliacion_inicio=[
                "2019-12-31",
                "2020-01-01",
                "2020-06-01",
                "2021-07-26",
                "2021-07-27",
                "x",
                None,
            ],
            afiliacion_cancelacion=[
                "2020-01-01",
                "2020-06-01",
                "2020-06-02",
                "2022-01-01",
                "x",
                "",
                None,
            ],
        ),
    }


def _make_bill_tables(generate_rows) -> dict[str, list[dict]]:
    bill_ids = [f"b{number}" for number in range(30)]
    referenced_ids = bill_ids[:1] * 8 + bill_ids[:15] + ["B1", "", None]
    bills = generate_rows(
        len(bill_ids),
        numero_periodo=["1/2021-CR", "01/2021-CR", "2/2021-CR", "12/2022-CR", None],
        legislatura=["Primera 2021", "primera  2022", "Tercera", "", None],
        presentacion_fecha=DATES * 3 + BAD_DATES,
        proponente=["Congreso", "Ejecutivo", None],
        grupo_parlamentario=[
            " Unión ",
            "Unión - La de Siempre",
            "\tBloque",
            "  ",
            None,
        ],
        ultimo_estado=STATUSES,
        ultima_comision=["Agua", "SAL", "Nadie", "", None],
        titulo=["Río - Añil", "--x--", " ", "K Å İ ẞ ø", "ley del agua", None],
        sumilla=["agua de río", "sal de mar", "", None],
        iniciativas_agrupadas=[
            None,
            [],
            ["b1"],
            ["b2", "b2", None],
            ["b7", "b20"],
            ["nada"],
            ["b29"],
        ],
    )
    return {
        "proyecto_ley": [
            {**bill, "id": bill_id} for bill_id, bill in zip(bill_ids, bills)
        ],
        "seguimiento": generate_rows(
            250,
            proyecto_ley_id=referenced_ids,
            fecha=DATES * 3 + BAD_DATES,
            detalle=["", None],
            comision=COMMITTEES,
            estado=STATUSES,
            recibido=_make_delivery_timestamps(),
        ),
        "firmante": generate_rows(
            250,
            proyecto_ley_id=referenced_ids,
            congresista=_make_name_variants(),
            firmante_tipo=["AUTOR", "COAUTOR", "COAUTOR", "ADHERENTE", "autor", None],
        ),
    }


def _make_plenary_tables(generate_rows) -> dict[str, list[dict]]:
    roll_call_pools = {
        "fecha": DATES * 8 + BAD_DATES,
        "hora": TIMES * 8 + BAD_TIMES,
        "tipo": ["asistencia"] * 8 + ["votacion"] * 12 + ["Votacion"],
        "recibido": _make_delivery_timestamps(),
    }
    count_columns = ("presentes", "ausentes", "licencias", "otros", "votos_si", "total")
    count_pools = dict.fromkeys(count_columns, [0, 1, 2, 3, 3, None])
    return {
        "plenos": generate_rows(
            20,
            filename=["a.pdf", "b.pdf", "Z.pdf", None],
            periodo_parlamentario=[
                "Congreso de la República - Periodo Parlamentario 2021 - 2026",
                "2016",
                None,
            ],
            legislatura=["Primera", "PRIMERA 2021", "Segunda", None],
            fecha=DATES + BAD_DATES,
        ),
        "acta_resultado": generate_rows(
            150,
            **roll_call_pools,
            **count_pools,
            quorum=[2, 3, None],
            asunto=[
                "Ley 1/2021-CR y 2/2021-CR, 1/2021-CR",
                "012/2022-CR",
                "x12/2022-CRx 1/2021-cr",
                "",
                None,
            ],
            presidente=["Río", "RÍO", None],
            etiquetas=["Agua;agua;Sal", ";", "Año", "", None],
        ),
        "acta_grupo": generate_rows(
            300,
            **roll_call_pools,
            **count_pools,
            grupo_parlamentario=GROUP_CODES,
            grupo_parlamentario_descripcion=["Á", "z", None],
        ),
        "acta_congresista": generate_rows(
            4000,
            **roll_call_pools,
            congresista=_make_name_variants(),
            grupo_parlamentario=GROUP_CODES,
            resultado=["SI"] * 14
            + ["AUS"] * 6
            + ["PRE"] * 3
            + ["NO", "ABST", "LE", "FA", "aus", "", None],
        ),
    }


def _make_sheets() -> list[dict]:
    uuid1, uuid2, uuid3, uuid4, uuid5, uuid6 = UUIDS
    tables_header = ("table_name", "pk", "update")
    types_header = ("column_name", "type", "nullable")
    foreign_keys_header = (
        "child_table",
        "child_column",
        "parent_table",
        "parent_column",
        "number",
    )
    group_header = [
        f"parliamentary_group_{name}" for name in ("id", "slug", "name", "code")
    ]
    seat_header = "seat_id committee_id parliamentary_group_id legislature_id seats start_date remark".split()
    sheets = {
        ("main", "tables"): [
            tables_header,
            *(
                (name, f"{name}_id", "TRUE")
                for name in ("legislature", "committee", "bill_status", "absent")
            ),
            ("committee_seat", "seat_id", "true"),
            ("committee_seat", "remark", "TRUE"),
            ("wide", "no_such_column", "TRUE"),
            ("parliamentary_group", "", "FALSE"),
            (),
        ],
        ("main", "column_type"): [
            types_header,
            ("seat_id", "INTEGER", "TRUE"),
            ("committee_id", "UUID", "TRUE"),
            ("seats", "SMALLINT"),
            ("seats", "TEXT", "TRUE"),
            ("start_date", "DATE", "TRUE"),
            ("remark", "", "TRUE"),
            ("c1", "BOOLEAN", "TRUE"),
            ("c27", "INTEGER", "FALSE"),
        ],
        ("main", "foreign_keys"): [
            foreign_keys_header,
            ("committee_seat", "committee_id", "committee", "committee_id"),
            ("committee", "committee_id", "committee", "committee_id", "2"),
            ("wide", "c27", "committee", "committee_id"),
            ("", "x", "committee", "committee_id"),
        ],
        ("main", "markdown"): [
            ("table_name", "column_name"),
            ("committee_seat", "remark"),
            ("committee", "absent"),
        ],
        ("main", "legislature"): [
            ("legislature_id", "legislature_slug"),
            (uuid2, "primera-2021"),
            (uuid1, "primera-2022"),
            (uuid3, "segunda-2029"),
        ],
        ("main", "committee"): [
            ("committee_id", "committee_slug"),
            (uuid5, "agua"),
            (uuid4, "agua"),
            (uuid4.upper(), "sal"),
            ("", "nadie"),
        ],
        ("main", "bill_status"): [
            ("bill_status_id", "bill_status_slug"),
            (uuid1, "publicado"),
            (uuid2, "en-comision"),
        ],
        ("main", "parliamentary_group"): [
            group_header,
            (uuid6, "union", "Unión", "AA"),
            (uuid5, "bloque", "", "BB"),
            (),
        ],
        ("main", "committee_seat"): [
            seat_header,
            ("1", uuid4, uuid6, uuid1, "32768"),
            ("01", uuid4, uuid6, uuid1, "-32768", "2024-02-29", "**firme**", "surplus"),
            ("1", uuid5, uuid6, uuid1, "2"),
            ("2", uuid1, "", "", "0", "", " "),
            ("3", "agua", "", "", "1"),
            ("4", uuid4, uuid6, uuid1, "1", "2023-02-29"),
            ("5", uuid4),
            (),
        ],
        ("main", "wide"): [
            [f"c{index}" for index in range(1, 30)],
            ["TRUE"] * 29,
            ["true"],
            [],
        ],
        ("glossary", "tables"): [
            tables_header,
            ("glossary", "term_id", "TRUE"),
            ("glossary_topic", "topic_id", "TRUE"),
        ],
        ("glossary", "column_type"): [
            types_header,
            ("term_id", "INTEGER"),
            ("topic_id", "INTEGER", "TRUE"),
            ("revised_on", "DATE", "TRUE"),
        ],
        ("glossary", "foreign_keys"): [
            foreign_keys_header,
            ("glossary", "topic_id", "glossary_topic", "topic_id"),
        ],
        ("glossary", "glossary"): [
            ("term_id", "term", "definition", "topic_id", "revised_on"),
            ("1", "Curul", "# Asiento\n\nDe un *miembro*.", "01", "2024-01-31"),
            ("1", "Repetido"),
            ("2", "Quórum", "", "9"),
            ("tres", "Pleno"),
        ],
        ("glossary", "glossary_topic"): [
            ("topic_id", "topic"),
            ("1", "Sala"),
            ("001", "Aula"),
        ],
        ("files", "location"): [
            ("ubigeo", "location_name", "lat", "lng", "seats"),
            ("100", "LIMA", "", "", "3"),
            ("0200", "SUR Ñ", "", "", "dos"),
            ("300",),
            ("x", "LIMA"),
            ("200", "OTRO SUR"),
        ],
        ("files", "table_names"): [
            ("old_name", "new_name"),
            ("candidato", "b"),
            ("candidato", "a"),
            ("a", "c"),
        ],
        ("files", "column_names"): [
            ("old_name", "new_name"),
            ("hoja_vida_id", "cv.id"),
            ("tipo", "seccion"),
            ("seccion", "part"),
            ("vigente", "elegido"),
            ("fecha",),
        ],
        ("files", "patches"): [
            ("id_dni", "id_nombres", "id_sexo"),
            ("7", "Primera", "M"),
            ("0007", "", "F"),
            ("404", "Nadie"),
            ("x", "Ilegible"),
        ],
        ("files", "vacancy_parties"): [("party",), ("LUNA",), ("",)],
        ("files", "corrections"): [
            ("kind", "old_value", "new_value"),
            ("mark_person", "maria-rio-strasse", "ana-maria-rio-strasse"),
            ("mark_person", "ana-maria-rio-strasse", "ana-rio-strasse"),
            ("signer_person", "ana-rio-strase", "ana-rio-strasse"),
            ("group_code", "OLD", "BB"),
            ("group_code", "OLD", "AA"),
            ("group_code", "aa"),
            ("group_slug", "union---la-de-siempre", "union"),
            ("bill_legislature", "2/2021-CR", "primera-2022"),
        ],
    }
    return [
        row
        for (workbook, name), rows in sheets.items()
        for row in make_sheet_rows(workbook, name, *rows)
    ]
