"""Voters are paired by numeric ids, which must preserve the sort order of their names. All names are fictional."""

import pytest

from curul.analytics import voters
from curul.operators.cooccurrence import cooccurrence
from tests.comparison import assert_rows
from tests.plans.test_task_sizes import MARKS, collect_stage_metrics


@pytest.fixture(scope="module")
def chamber(raw_folder) -> str:
    marks = [
        {
            "congresista": name,
            "tipo": "votacion",
            "fecha": "2022-03-01",
            "hora": f"09:00:{i:02}",
            "resultado": vote,
        }
        for i in range(20)
        for name, vote in [
            ("Zoe", "SI"),
            ("Ivo 9", "SI"),
            ("Ana", "NO"),
            ("Ivo 10", "SI"),
        ]
    ]
    return raw_folder(acta_congresista=marks)


@pytest.fixture
def paired_types(monkeypatch) -> set[str]:
    """Record the column types of the DataFrames passed to ``cooccurrence``."""
    types = set()

    def cooccurrence_spy(entries, min_shared):
        types.update(dtype for _, dtype in entries.dtypes)
        return cooccurrence(entries, min_shared)

    monkeypatch.setattr(voters, "cooccurrence", cooccurrence_spy)
    return types


def test_closest_voters_uses_numeric_ids_and_breaks_ties_by_name(
    spark, chamber, paired_types
):
    peers = voters.closest_voters(spark, chamber, places=1).select(
        "person", "peer", "agreed"
    )
    assert_rows(
        peers,
        [
            ("ana", "ivo-10", 0),
            ("ivo-10", "ivo-9", 20),
            ("ivo-9", "ivo-10", 20),
            ("zoe", "ivo-10", 20),
        ],
    )
    assert paired_types == {"timestamp_ntz", "bigint"}


def test_voting_blocs_uses_numeric_ids_and_labels_by_smallest_name(
    spark, chamber, paired_types
):
    bloc_members = [(person, "ivo-10", 3, 2) for person in ("ivo-10", "ivo-9", "zoe")]
    assert_rows(
        voters.voting_blocs(spark, chamber), [("ana", "ana", 1, 0), *bloc_members]
    )
    assert paired_types == {"timestamp_ntz", "bigint"}


def test_voting_blocs_shuffles_ballots_only_three_times_without_broadcast_joins(
    spark, raw_folder, configure
):
    source = raw_folder(acta_congresista=[*MARKS, {**MARKS[0], "congresista": "Zoe"}])
    # Use small input splits so that the file is read by one task per core, like a large table.
    split_bytes = str(2048 // spark.sparkContext.defaultParallelism)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": split_bytes,
        }
    )
    blocs = []
    shuffle_counts = collect_stage_metrics(
        spark,
        lambda: blocs.extend(voters.voting_blocs(spark, source).collect()),
        "shuffleWriteRecords",
    )
    assert sum(count >= len(MARKS) for count in shuffle_counts) == 3
    assert len(blocs) == 21 and ("zoe", "zoe", 1, 0) in blocs
