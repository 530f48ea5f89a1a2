"""Tests for the tables that jobs publish as side outputs, and for reports with hand-calculated expected values."""

import pytest
from curul.plans.candidates.maintenance import cascade_key_update
from tests.comparison import assert_rows
from tests.raw_folders import records
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently


def test_merged_cv_ids_cascade_to_all_three_published_tables(
    spark, raw_folder, warehouse
):
    source = raw_folder(
        candidato=records("hoja_vida_id id_dni", (1, "7"), (2, "007"), (3, "8")),
        declaracion=records("hoja_vida_id", (2,), (3,), (9,), (None,)),
        antecedente=records("hoja_vida_id", (2,), (2,)),
    )
    cascade_key_update(spark, source, warehouse.folder.path)
    for table, ids in {
        "candidato": [1, 1, 3],
        "declaracion": [1, 3, 9, None],
        "antecedente": [1, 1],
    }.items():
        assert_rows(warehouse.version(1)[table].select("hoja_vida_id"), zip(ids))
