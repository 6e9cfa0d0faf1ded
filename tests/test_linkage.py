"""Death-index linkage and identity clusters on hand-written rows."""

from __future__ import annotations

import random

from carelake.operators.components import bipartite_components
from carelake.plans import linkage
from carelake.sources.schemas import DEATH_MANIFEST, REGISTRY_MEMBERS


def _manifest(spark, rows):
    return spark.createDataFrame(rows, DEATH_MANIFEST)


def test_best_match_per_chart_number(spark):
    # Made-up death-index candidates for the test.
    rows = [(12, "2020", "1", "5", "*", 40, 1), (12, "2021", "2", "6", None, 90, 1),
            (12, "2022", "3", "7", "x", None, 1), (12, "2023", "4", "8", "*", 99, 0),
            (123456789, "2019", None, "1", None, 10, 1)]
    out = {r.mrn: r for r in linkage.best_death_match_per_mrn(_manifest(spark, rows)).collect()}
    assert out["0000012"].ndi_prob_score == 90 and out["0000012"].ndi_death_date == "2021/2/6"
    assert out["123456789"].ndi_death_date is None


def test_ties_break_by_date_text_then_flag(spark):
    rows = [(5, "2020", "1", "5", "x", 50, 1), (5, "2019", "1", "5", "*", 50, 1), (5, None, "1", "5", "*", 50, 1)]
    out = linkage.best_death_match_per_mrn(_manifest(spark, rows)).collect()
    assert [(r.ndi_death_date, r.ndi_exact_match) for r in out] == [("2019/1/5", "*")]


def test_link_flags_crosswalk_and_duplicates(spark):
    manifest = _manifest(spark, [(12, "2020", "1", "5", "*", 40, 1), (13, "2020", "1", "5", None, 40, 1),
                                 (14, "2020", "1", "5", "x", 40, 1), (15, "2020", "1", "5", "*", 40, 1)])
    members = spark.createDataFrame([("P1", 12, "substance use"), ("P1", 12, "hepatitis c"),
                                     ("P2", 13, "substance use"), ("P3", 14, "substance use")],
                                    REGISTRY_MEMBERS)
    out = {r.pat_id: r for r in linkage.link_death_records(manifest, members).collect()}
    assert set(out) == {"P1", "P2", "P3"}
    assert (out["P1"].ndi_exact_match, out["P2"].ndi_exact_match, out["P3"].ndi_exact_match) == ("Y", "N", "x")


def test_per_patient_keeps_one_row(spark):
    manifest = _manifest(spark, [(12, "2020", "1", "5", "*", 40, 1), (99, "2021", "1", "5", "*", 80, 1)])
    members = spark.createDataFrame([("P1", 12, "substance use"), ("P1", 99, "historical hiv")], REGISTRY_MEMBERS)
    out = linkage.link_death_records_per_patient(manifest, members).collect()
    assert len(out) == 1 and out[0].ndi_prob_score == 80


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"p{rnd.randrange(60)}", f"m{rnd.randrange(70)}") for _ in range(90)]
    edges += [(f"c{i}", f"cm{i}") for i in range(10)] + [(f"c{i + 1}", f"cm{i}") for i in range(9)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for p, m in edges:
        parent[find("L" + p)] = find("R" + m)
    groups = {}
    for p, _ in edges:
        groups.setdefault(find("L" + p), set()).add(p)
    want = {p: min(g) for g in groups.values() for p in g}
    df = spark.createDataFrame(edges, "p string, m string")
    got = {r.p: r.component for r in bipartite_components(df, "p", "m").collect()}
    assert got == want
    assert got["c9"] == "c0"


def test_manifest_text_round_trip_links_like_parquet(spark, sf_dir, tmp_path):
    from carelake.plans import jobs
    from carelake.sources.tables import read_source

    text = str(tmp_path / "manifest")
    (read_source(spark, sf_dir, "death_manifest").coalesce(2)
     .write.option("header", True).option("sep", "\t")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(text))
    from_text = sorted(map(tuple, jobs.run_link_death_records(spark, sf_dir, manifest_file=text).collect()), key=repr)
    from_parquet = sorted(map(tuple, jobs.run_link_death_records(spark, sf_dir).collect()), key=repr)
    assert from_text == from_parquet and len(from_text) > 0


def test_long_chain_settles_in_few_rounds(spark):
    n = 300
    edges = [(f"p{i:04d}", f"m{i:04d}") for i in range(n)] + [(f"p{i + 1:04d}", f"m{i:04d}") for i in range(n - 1)]
    df = spark.createDataFrame(edges, "p string, m string")
    got = bipartite_components(df, "p", "m").collect()
    assert {r.component for r in got} == {"p0000"}
    assert {(r.n_left, r.n_right) for r in got} == {(n, n)}


def test_chain_rising_outwards_from_the_middle_settles(spark):
    # The smallest id sits at one end and the others rise outwards from the middle.
    n = 221
    order = [0] + sorted(range(1, n), key=lambda i: (i % 2 == 0, -i if i % 2 else i))
    edges = [(order[i], i) for i in range(n)] + [(order[i + 1], i) for i in range(n - 1)]
    got = bipartite_components(spark.createDataFrame(edges, "p long, m long"), "p", "m").collect()
    assert {(r.component, r.n_left, r.n_right) for r in got} == {(0, n, n)}
