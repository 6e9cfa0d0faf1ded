"""Source readers: declared-schema binding and year-slice predicates."""

from __future__ import annotations

from carelake.sources import schemas
from carelake.sources.tables import conform, read_source, year_predicates


def test_year_predicates_are_half_open_ranges():
    assert year_predicates("contact_date", [2013, 2012, 2013]) == [
        "contact_date >= '2012-01-01' AND contact_date < '2013-01-01'",
        "contact_date >= '2013-01-01' AND contact_date < '2014-01-01'"]


def test_conform_binds_by_name_and_fills_missing(spark):
    df = spark.createDataFrame([(5, "Z1")], "PAT_MRN_ID long, PAT_ID string")
    out = conform(df, schemas.REGISTRY_MEMBERS)
    assert out.columns == ["pat_id", "pat_mrn_id", "registry_name"]
    assert tuple(out.collect()[0]) == ("Z1", 5, None)


def test_read_source_uses_declared_types(spark, small_dir):
    df = read_source(spark, small_dir, "encounters")
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schemas.ENCOUNTERS]
    assert df.count() > 0
