"""Dwelling jobs against SQL statements, and dwelling links against a plain union-find. Small rows are made up."""

import random

import pytest

from dwellstat.operators.dwellings import link_dwellings
from dwellstat.plans import dwellings as J
from dwellstat.plans import dwellings_sql as DS
from dwellstat.plans import outputs
from tests.compare import diff, duck

CASES = [
    (J.clean_rows_with_dwelling, DS.CLEAN_ROWS_WITH_DWELLING_SQL),
    (J.dwelling_stock_by_year, DS.DWELLING_STOCK_BY_YEAR_SQL),
    (J.retrofit_potential, DS.RETROFIT_POTENTIAL_SQL),
    (J.certificate_corrections, DS.CERTIFICATE_CORRECTIONS_SQL),
    (J.time_to_band_c, DS.TIME_TO_BAND_C_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    problem = diff(job(spark, path), duck(path), sql)
    assert problem is None, problem


def test_clean_rows_are_written(spark, small_dir):
    rows = J.clean_rows_with_dwelling(spark, small_dir)
    assert spark.read.parquet(outputs.newest(spark, small_dir, "clean_with_dwelling")).count() == rows.count() > 0


def plain_links(rows):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for key, reference, number in rows:
        for other in (("b", reference) if (reference or "").strip() else None, ("u", number) if number is not None else None):
            if other:
                root[find(other)] = find(("k", key))
    groups = {}
    for key in {r[0] for r in rows}:
        groups.setdefault(find(("k", key)), []).append(key)
    return {key: (min(g), len(g)) for g in groups.values() for key in g}


def linked(rows):
    return {r[0]: (r[1], r[2]) for r in link_dwellings(rows).collect()}


def test_links_of_random_rows(spark):
    rng = random.Random(4)
    rows = [(str(rng.randrange(150)), rng.choice([None, "", "  ", "7", *map(str, range(100, 190))]), rng.choice([None, 7, *range(200, 290)])) for _ in range(170)]
    rows += [(f"chain{i}", str(1000 + i // 2), 2000 + (i + 1) // 2) for i in range(60)]  # one long dwelling
    rows += [(f"hot{i}", "same for all", i + 5000) for i in range(300)]
    df = spark.createDataFrame(rows + rows[:20], "LMK_KEY string, BUILDING_REFERENCE_NUMBER string, UPRN long")
    assert linked(df) == plain_links(rows)
    assert linked(df.limit(0)) == {}


def test_links_of_landed_rows(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/certificates.parquet").select("LMK_KEY", "BUILDING_REFERENCE_NUMBER", "UPRN")
    assert linked(rows) == plain_links([tuple(r) for r in rows.collect()])
