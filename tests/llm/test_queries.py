"""Test the operators on the sample corpus with their production settings."""

from __future__ import annotations

import math
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from spokehouse.llm import queries
from spokehouse.specification import get_specification_sql
from tests.compare import collect_sorted_rows
from tests.llm.corpus import passes_luhn_check


@pytest.fixture(scope="module")
def documents(city_dir):
    return pq.read_table(f"{city_dir}/documents.parquet").to_pandas()


def join_with_documents(documents_pdf, result_df):
    joined_pdf = documents_pdf.merge(
        result_df.toPandas(), on="doc_id", suffixes=("", "_new"), validate="1:1"
    )
    assert len(joined_pdf) == len(documents_pdf)
    return joined_pdf


def test_jaccard_join_matches_sql_specification(spark, city_dir, documents):
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        expected = connection.sql(
            get_specification_sql(queries.jaccard_join)
        ).fetchall()
    assert collect_sorted_rows(queries.jaccard_join(spark, city_dir)) == sorted(
        expected
    )


def test_identifies_language_of_held_out_documents(spark, city_dir, documents):
    held_out_pdf = join_with_documents(
        documents, queries.language_id(spark, city_dir)
    ).query("held_out")
    assert (
        len(held_out_pdf) > 200
        and (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.98
    )


def test_ranks_held_out_documents_by_grade(spark, city_dir):
    labels_pdf = pq.read_table(f"{city_dir}/labels.parquet").to_pandas()
    held_out_pdf = join_with_documents(
        labels_pdf, queries.quality_grades(spark, city_dir)
    ).query("held_out")
    true_grade = (1 - held_out_pdf.toxic) * (1 + held_out_pdf.quality)
    assert (
        held_out_pdf.expected_grade.groupby(true_grade).mean().is_monotonic_increasing
    )
    assert (held_out_pdf.selected == (true_grade == queries.CLEAN)).mean() >= 0.88


def test_separates_clean_from_toxic_and_low_quality_texts_given_enough_ratings(
    spark, city_dir
):
    data_dir = str(Path(city_dir).with_name("sf0.1"))
    labels_pdf = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    held_out_pdf = join_with_documents(
        labels_pdf, queries.quality_grades(spark, data_dir)
    ).query("held_out")
    assert held_out_pdf.query("toxic == 1").selected.mean() <= 0.05
    assert held_out_pdf.query("quality == 0").selected.mean() <= 0.05
    assert held_out_pdf.query("toxic == 0 and quality == 1").selected.mean() >= 0.99


def test_license_scan_flags_exactly_the_documents_with_a_notice(
    spark, city_dir, documents
):
    joined_pdf = join_with_documents(documents, queries.license_scan(spark, city_dir))
    has_notice = joined_pdf.text.str.contains(
        "Licensed under|licensed under|MIT License|rights reserved"
    )
    assert has_notice.any() and ((joined_pdf.licenses.map(len) > 0) == has_notice).all()


def test_replaces_pii_and_preserves_numbers_that_fail_luhn_check(
    spark, city_dir, documents
):
    pii_pattern = re.compile(
        r"\S+@\S+|\d{3}-\d{4}|\d{16}|\d+(?:\.\d+){3}|AKIA\w+|[\da-f]{18,}"
    )
    for row in join_with_documents(
        documents, queries.pii_surrogates(spark, city_dir)
    ).itertuples():
        matches = set(pii_pattern.findall(row.text))
        non_pii = {match for match in matches if len(match) == 16 and match.isdigit()}
        non_pii -= set(filter(passes_luhn_check, non_pii))
        assert {match for match in matches if match in row.text_new} == non_pii
        assert (matches == non_pii) == (row.text == row.text_new)
        assert row.n_chars_new == len(row.text_new)


def test_packed_sequence_count_is_near_lower_bound(spark, city_dir):
    pieces_pdf = queries.sequence_packing(spark, city_dir).toPandas()
    assert pieces_pdf.sequence_id.nunique() <= 1.002 * math.ceil(
        pieces_pdf.length.sum() / 1024
    )
