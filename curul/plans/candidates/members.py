"""Select the elected members and resolve names in minutes and bills to member IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    regexp_substr,
    when,
)

from curul.functions.parsing import parse_number
from curul.functions.text import contains_any, name_slug, person_slug
from curul.operators.changes import patch_rows
from curul.operators.joins import (
    lookup,
    derive_on_distinct_values,
    delete_not_in,
    recode,
    with_in_list_flag,
)
from curul.sources.raw import RawData
from curul.sources.scratch import materialize

# Substrings of the filing statuses that end a candidacy.
WITHDRAWN_STATUSES = ("IMPROCEDENTE", "EXCLUSION", "RENUNCI", "RETIRO")

# The two offices to which members are elected.
CONGRESS = "CONGRESISTA DE LA REPÚBLICA"
ANDEAN_PARLIAMENT = "REPRESENTANTE ANTE EL PARLAMENTO ANDINO"

PATCHED_COLUMNS = ("id_nombres", "id_sexo")


def candidate_slug() -> Column:
    """Return the slug of a candidate's full name as filed."""
    return name_slug("id_nombres", "id_apellido_paterno", "id_apellido_materno")


def distinct_cv_ids(candidates: DataFrame) -> DataFrame:
    """Return the distinct non-null ``hoja_vida_id`` values."""
    return candidates.select("hoja_vida_id").dropna().distinct()


def get_elected_members(raw: RawData) -> DataFrame:
    """Return the candidates on the elected list, excluding withdrawn candidacies."""
    active_candidates = raw["candidato"].filter(
        ~contains_any("expediente_estado", WITHDRAWN_STATUSES)
    )
    return delete_not_in(
        active_candidates,
        "hoja_vida_id",
        raw.side_file("electos").select("hoja_vida_id"),
    )


def get_member_keys(raw: RawData) -> DataFrame:
    """Materialize members' ``hoja_vida_id`` and parsed ``id_dni``, so a small result avoids shuffling child tables."""
    return materialize(
        get_elected_members(raw).select(
            "hoja_vida_id", parse_number("id_dni").alias("id_dni")
        )
    )


def filter_to_members(df: DataFrame, members: DataFrame) -> DataFrame:
    """Drop child table rows whose ``hoja_vida_id`` is known not to belong to a member."""
    return delete_not_in(df, "hoja_vida_id", members.select("hoja_vida_id"))


def build_member_lookup(raw: RawData) -> DataFrame:
    """Return the ``slug`` and ``cv_id`` of every member row."""
    return get_elected_members(raw).select(
        candidate_slug().alias("slug"), col("hoja_vida_id").alias("cv_id")
    )


def with_positions(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the office sought, ``position_postulation``, and the office won, ``position_elected``.

    Candidates who also ran for vice president are recorded under that office only, so their seat is inferred from
    the source election file.
    """
    office = col("cargo_nombre")
    congress_vp_candidates = candidates.filter(
        (col("fuente") == "congreso") & office.contains("VICEPRESIDENTE")
    )
    flagged_members = with_in_list_flag(
        members,
        "hoja_vida_id",
        congress_vp_candidates.select("hoja_vida_id"),
        "_congress",
    )
    seat = when(col("_congress"), CONGRESS).when(~col("_congress"), ANDEAN_PARLIAMENT)
    combined_office = concat(
        regexp_substr(office, lit("^(?:PRIMER|SEGUNDO) VICEPRESIDENTE")),
        lit(" Y "),
        seat,
    )
    office_sought = col("position_postulation")
    office_won = when(office_sought.contains("PARLAMENTO"), ANDEAN_PARLIAMENT).when(
        office_sought.contains("CONGRESISTA"), CONGRESS
    )
    return (
        flagged_members.withColumn(
            "position_postulation",
            coalesce(when(isnotnull("hoja_vida_id"), combined_office), office),
        )
        .withColumn("position_elected", office_won)
        .drop("_congress")
    )


def get_manual_patches(raw: RawData) -> DataFrame:
    """Return the manual corrections to individual candidates, keyed by national ID (DNI)."""
    return raw.sheets.table("files", "patches", ["id_dni", *PATCHED_COLUMNS])


def apply_patches(candidates: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply the last patch listed for each national ID and add the ``patched`` flag."""
    return patch_rows(
        candidates, patches, parse_number("id_dni"), "fila", PATCHED_COLUMNS
    )


def build_member_table(raw: RawData) -> DataFrame:
    """Return members with typed keys, both offices and patches. Slugs are built before patching to keep URLs stable."""
    members = with_positions(get_elected_members(raw), raw["candidato"]).withColumn(
        "congressperson_slug", candidate_slug()
    )
    typed_keys = {name: parse_number(name) for name in ("id_dni", "postula_ubigeo")}
    return (
        apply_patches(members, get_manual_patches(raw))
        .withColumns(typed_keys)
        .drop("cargo_nombre")
    )


def with_person_slug(df: DataFrame) -> DataFrame:
    """Add ``person``, the slug of ``congresista``."""
    return df.withColumn("person", person_slug("congresista"))


def resolve_members(
    df: DataFrame, slug: Column, raw: RawData, correction_type: str
) -> DataFrame:
    """Add ``congressperson_slug``, after manual corrections of the given type, and look up ``congressperson_id``.

    If several members share a slug, the smallest ID is used. Unmatched slugs get a null ID.
    """
    with_slug = df.withColumn("congressperson_slug", slug)
    corrected = recode(
        with_slug, "congressperson_slug", raw.sheets.corrections(correction_type)
    )
    return lookup(
        corrected, "congressperson_slug", build_member_lookup(raw), "congressperson_id"
    )


def resolve_member_names(
    names: DataFrame, raw: RawData, correction_type: str
) -> DataFrame:
    """Apply :func:`resolve_members` to the ``congresista`` column. Deduplicate the names before calling."""
    return resolve_members(names, person_slug("congresista"), raw, correction_type)


def with_member_id(
    df: DataFrame, raw: RawData, correction_type: str, names: DataFrame | None = None
) -> DataFrame:
    """Apply :func:`resolve_members` to ``congresista`` in a large table. ``names`` is a cheaper source of its values."""
    source_names = (df if names is None else names).select("congresista")
    return derive_on_distinct_values(
        df,
        source_names,
        lambda distinct_names: resolve_member_names(
            distinct_names, raw, correction_type
        ),
    )
