"""Tests for detail layer constraints, duplicated here because the loads and the validation SQL share one definition."""

import pyarrow.parquet
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from daybook.schemas import DETAIL_TABLES, FORM101_COPY

_CHART_FLAG_COLUMNS = "min_term min_term_measure max_term max_term_measure ledger_acc_full_name_translit is_revaluation is_correct"

# Table name -> (key columns, other non-nullable columns, maximum string lengths).
CONSTRAINTS = {
    "ft_posting_f": ("", "oper_date credit_account_rk debet_account_rk", {}),
    "ft_balance_f": ("on_date account_rk", "", {}),
    "md_account_d": (
        "data_actual_date account_rk",
        "data_actual_end_date account_number char_type currency_rk currency_code",
        {"account_number": 20, "char_type": 1, "currency_code": 3},
    ),
    "md_currency_d": (
        "currency_rk data_actual_date",
        "",
        {"currency_code": 25, "code_iso_char": 3},
    ),
    "md_exchange_rate_d": ("data_actual_date currency_rk", "", {"code_iso_num": 3}),
    "md_ledger_account_s": (
        "ledger_account start_date",
        "",
        {
            "chapter_name": 16,
            "section_name": 22,
            "subsection_name": 21,
            "ledger1_account_name": 47,
            "ledger_account_name": 153,
            "pair_account": 5,
            **dict.fromkeys(
                ["chapter", "characteristic", *_CHART_FLAG_COLUMNS.split()], 1
            ),
        },
    ),
}


@pytest.mark.parametrize("spec", DETAIL_TABLES, ids=lambda spec: spec.name)
def test_detail_table_matches_expected_constraints_and_sample_schema(spec, samples):
    key, required, max_lengths = CONSTRAINTS[spec.name]
    assert set(spec.key) == set(key.split())
    assert {field.name for field in spec.fields if field.required} == {
        *key.split(),
        *required.split(),
    }
    assert {
        field.name: field.max_length for field in spec.fields if field.max_length
    } == max_lengths

    sample_schema = pyarrow.parquet.read_schema(
        samples / "sf0.001" / f"{spec.name}.parquet"
    )
    columns = [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(sample_schema, True)
    ]
    assert [(field.name, field.type) for field in spec.fields] == columns


def test_v2_copy_is_keyed_by_ledger_account_and_period():
    assert set(FORM101_COPY.key) == {"ledger_account", "from_date", "to_date"}
