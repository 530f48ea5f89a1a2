"""Report values that fail id lookups during loads, and suggest entries for the corrections sheet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collect_set,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    split,
    struct,
)

from curul.functions.parsing import parse_number
from curul.functions.text import slugify
from curul.operators.constraints import enforce_checks
from curul.operators.joins import lookup, aggregate_by_key, union_by_name
from curul.operators.similarity import edit_distance_join, word_subset_join
from curul.plans.bills.loads import link_bills, link_steps
from curul.plans.candidates.members import (
    candidate_slug,
    resolve_member_names,
    build_member_lookup,
)
from curul.plans.plenary.tallies import with_group_id
from curul.sources.raw import RawData
from curul.sources.scratch import materialize

# Two words, such as a given name and a surname, match too many people to give a useful suggestion.
MIN_ALIAS_WORDS = 3


def unmatched_lookup_values(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """List the values that fail id lookups during loads, so that editors can extend the sheets and corrections.

    Unmatched statuses are tolerated; any other unmatched value is ``blocking`` and raises in strict mode.
    """
    raw = RawData(spark, source)

    def count_by(table: str, *columns: str) -> DataFrame:
        return raw[table].groupBy(*columns).count()

    marks = resolve_member_names(
        count_by("acta_congresista", "congresista"), raw, "mark_person"
    )
    signatures = resolve_member_names(
        count_by("firmante", "congresista"), raw, "signer_person"
    )
    tallies = with_group_id(count_by("acta_grupo", "grupo_parlamentario"), raw.sheets)
    bills = link_bills(raw["proyecto_ley"], raw.sheets).withColumn("count", lit(1))
    committees = link_steps(count_by("seguimiento", "comision", "estado"), raw.sheets)
    statuses = count_by("seguimiento", "estado").withColumn("slug", slugify("estado"))
    lookups = {
        "mark_person": (marks, "congressperson_slug", "congressperson_id"),
        "signer_person": (signatures, "congressperson_slug", "congressperson_id"),
        "group_code": (tallies, "grupo_parlamentario", "parliamentary_group_id"),
        "bill_legislature": (bills, "legislature_slug", "legislature_id"),
        "bill_committee": (
            bills.filter(isnotnull("ultima_comision")),
            "last_committee_slug",
            "last_committee_id",
        ),
        "step_committee": (
            committees.filter(isnotnull("comision")),
            "committee_slug",
            "committee_id",
        ),
        "step_status": (
            lookup(statuses.dropna(), "slug", raw.sheets.ids("bill_status"), "id"),
            "slug",
            "id",
        ),
    }
    unmatched_values = union_by_name(
        df.filter(isnull(id_column)).select(
            lit(lookup_name).alias("link"),
            col(key_column).alias("lookup_value"),
            "count",
        )
        for lookup_name, (df, key_column, id_column) in lookups.items()
    )
    report = unmatched_values.groupBy("link", "lookup_value").agg(
        F.sum("count").alias("row_count")
    )
    return enforce_checks(
        report.withColumn("blocking", col("link") != "step_status"),
        strict,
        col("blocking"),
    )


def name_typo_candidates(
    spark: SparkSession, source: str, max_edits: int = 2
) -> DataFrame:
    """Suggest member slugs within ``max_edits`` of each unmatched name in the marks; ``best`` flags the closest."""
    unmatched_slugs, member_slugs = _get_unmatched_and_member_slugs(
        RawData(spark, source), "acta_congresista", "mark_person"
    )
    matches = materialize(
        edit_distance_join(
            unmatched_slugs, "wrong_slug", member_slugs, "right_slug", max_edits
        )
    )
    nearest_matches = aggregate_by_key(
        matches,
        ["wrong_slug"],
        F.min(struct("distance", "right_slug")).alias("nearest"),
    )
    is_best_match = col("right_slug") == col("nearest.right_slug")
    enriched_matches = (
        matches.join(nearest_matches, "wrong_slug")
        .join(unmatched_slugs, "wrong_slug")
        .join(member_slugs, "right_slug")
    )
    return enriched_matches.select(
        "wrong_slug",
        "right_slug",
        "distance",
        "cv_id",
        col("uses").alias("marks"),
        is_best_match.alias("best"),
    )


def name_alias_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Suggest members for unmatched signers whose name is missing a word or has a different word order."""
    unmatched_slugs, member_slugs = _get_unmatched_and_member_slugs(
        RawData(spark, source), "firmante", "signer_person"
    )
    eligible_slugs = unmatched_slugs.filter(
        size(_words("wrong_slug")) >= MIN_ALIAS_WORDS
    )
    matches = materialize(
        word_subset_join(
            eligible_slugs, _words("wrong_slug"), member_slugs, _words("right_slug")
        )
    )
    return matches.join(
        aggregate_by_key(matches, ["wrong_slug"], count("*").alias("options")),
        "wrong_slug",
    ).select(
        "wrong_slug",
        "right_slug",
        "missing_word",
        "cv_id",
        col("uses").alias("signatures"),
        "options",
    )


def slug_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Find distinct candidates who share a name slug, which makes name lookups ambiguous."""
    candidates = RawData(spark, source)["candidato"].filter(isnotnull("hoja_vida_id"))
    candidate_slugs = candidates.select(
        candidate_slug().alias("slug"),
        "hoja_vida_id",
        parse_number("id_dni").alias("dni"),
    )
    ids_by_slug = candidate_slugs.groupBy("slug").agg(
        sort_array(collect_set("hoja_vida_id")).alias("cv_ids"),
        F.min("hoja_vida_id").alias("chosen_id"),
        count_distinct("dni").alias("identity_numbers"),
    )
    return ids_by_slug.filter(size("cv_ids") > 1)


def _words(slug_column: str) -> Column:
    return array_remove(array_distinct(split(slug_column, "-")), "")


def _get_unmatched_and_member_slugs(
    raw: RawData, table: str, correction_scope: str
) -> tuple[DataFrame, DataFrame]:
    """Return the table's unmatched slugs with their row counts in ``uses``, and the member slugs with their ``cv_id``."""
    resolved_names = resolve_member_names(
        raw[table].groupBy("congresista").count(), raw, correction_scope
    )
    unmatched_names = resolved_names.filter(
        isnull("congressperson_id") & (col("congressperson_slug") != "")
    )
    unmatched_slugs = unmatched_names.groupBy(
        col("congressperson_slug").alias("wrong_slug")
    ).agg(F.sum("count").alias("uses"))
    members = build_member_lookup(raw).filter(isnotnull("cv_id"))
    member_slugs = members.groupBy(col("slug").alias("right_slug")).agg(
        F.min("cv_id").alias("cv_id")
    )
    return materialize(unmatched_slugs), materialize(member_slugs)
