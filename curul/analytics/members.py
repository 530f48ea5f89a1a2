"""Reports on each member's public record. Metrics are aggregated per person before member IDs are resolved."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    reverse,
)

from curul.functions.measures import last_row, null_to_zero, percentage
from curul.operators.joins import recode, union_by_name, with_match_flag
from curul.operators.sequences import top_n_per_key
from curul.plans.bills.status import laws
from curul.plans.candidates.members import (
    distinct_cv_ids,
    get_elected_members,
    resolve_members,
    with_member_id,
)
from curul.plans.plenary.roll_calls import (
    ATTENDANCE,
    get_current_daily_marks,
    get_current_marks,
    is_ballot,
    is_attendance_check,
)
from curul.sources.raw import RawData


def member_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Build each member's public profile from attendance, voting and bill records."""
    raw = RawData(spark, source)
    conditions = {
        "checks": is_attendance_check(),
        "present": is_attendance_check() & (col("resultado") == "PRE"),
        "ballots": is_ballot(),
    }
    members_df = (
        distinct_cv_ids(get_elected_members(raw))
        .toDF("cv_id")
        .withColumn("elected", lit(True))
    )
    # Union the three sources and aggregate once. Joins would hold a hash table and a sort per source in the same task.
    return (
        union_by_name(
            [
                members_df,
                _count_marks_per_person(raw, get_current_marks(raw), conditions),
                _signed_bills(raw),
            ]
        )
        .groupBy("cv_id")
        .agg(
            bool_or("elected").alias("elected"),
            *(F.sum(name).alias(name) for name in conditions),
            count("proyecto_ley_id").alias("bills_signed"),
            count_if("authored").alias("bills_authored"),
            count_if(col("authored") & col("law")).alias("laws"),
        )
        .filter("elected")
        .select(
            "cv_id",
            null_to_zero("checks").alias("checks"),
            percentage("present", "checks").alias("present_percentage"),
            null_to_zero("ballots").alias("ballots"),
            "bills_signed",
            "bills_authored",
            "laws",
        )
    )


def most_absent_by_district(
    spark: SparkSession, source: str, places: int = 5, min_checks: int = 20
) -> DataFrame:
    """Return each district's top members by absence rate, among those with at least ``min_checks`` attendance checks."""
    raw = RawData(spark, source)
    conditions = {
        "checks": is_attendance_check(),
        "absences": col("resultado") == "AUS",
    }
    person_counts_df = _count_marks_per_person(
        raw, get_current_marks(raw, ATTENDANCE), conditions
    )
    member_counts_df = person_counts_df.groupBy("cv_id").agg(
        *(F.sum(name).alias(name) for name in conditions)
    )
    members_df = get_elected_members(raw).withColumnRenamed("hoja_vida_id", "cv_id")
    districts_df = members_df.groupBy("cv_id").agg(
        F.min("postula_distrito").alias("district")
    )
    absence_rates_df = (
        member_counts_df.filter(col("checks") >= min_checks)
        .join(districts_df, "cv_id")
        .withColumn("absence_percentage", percentage("absences", "checks"))
    )
    ranked_df = top_n_per_key(
        absence_rates_df,
        "district",
        [desc("absence_percentage"), desc("checks"), "cv_id"],
        places,
    )
    return ranked_df.select(
        "district", "place", "cv_id", "checks", "absences", "absence_percentage"
    )


def party_group_flows(spark: SparkSession, source: str) -> DataFrame:
    """Count members by the party they were elected for and their latest parliamentary group.

    Outdated group codes are corrected. The group is null for members who never belonged to one.
    """
    raw = RawData(spark, source)
    marks_with_group = F.filter(
        "marks", lambda mark: mark["grupo_parlamentario"].isNotNull()
    )
    last_daily_mark = F.slice(reverse(marks_with_group), 1, 1)
    person_groups_df = (
        get_current_daily_marks(raw, with_group=True)
        .select("person", inline(last_daily_mark))
        .withColumnRenamed("grupo_parlamentario", "group_code")
        .groupBy("person")
        .agg(last_row("held_at", "tipo", "group_code").alias("seat"))
    )
    member_groups_df = (
        resolve_members(person_groups_df, col("person"), raw, "mark_person")
        .groupBy(col("congressperson_id").alias("hoja_vida_id"))
        .agg(F.max("seat")["group_code"].alias("group_code"))
    )
    parties_df = (
        get_elected_members(raw)
        .groupBy("hoja_vida_id")
        .agg(F.min("org_politica_nombre").alias("party"))
    )
    party_groups_df = parties_df.filter(isnotnull("hoja_vida_id")).join(
        member_groups_df, "hoja_vida_id", "left"
    )
    corrected_df = recode(
        party_groups_df, "group_code", raw.sheets.corrections("group_code")
    )
    return corrected_df.groupBy("party", "group_code").agg(count("*").alias("members"))


def _count_marks_per_person(
    raw: RawData, marks_df: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    """Return each person's ``cv_id`` and the number of their marks matching each named condition."""
    count_aggs = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    resolved_df = resolve_members(
        marks_df.groupBy("person").agg(*count_aggs), col("person"), raw, "mark_person"
    )
    return resolved_df.select(col("congressperson_id").alias("cv_id"), *conditions)


def _signed_bills(raw: RawData) -> DataFrame:
    """Return one row per member and signed bill, flagging whether they ``authored`` it and whether it became ``law``."""
    signatures_df = raw["firmante"].filter(isnotnull("proyecto_ley_id"))
    member_bills_df = (
        with_member_id(signatures_df, raw, "signer_person")
        .groupBy(col("congressperson_id").alias("cv_id"), "proyecto_ley_id")
        .agg(bool_or(col("firmante_tipo") == "AUTOR").alias("authored"))
    )
    return with_match_flag(member_bills_df, "proyecto_ley_id", laws(raw), "law")
