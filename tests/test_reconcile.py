"""Differences of two tables equal a comparison row by row, for any number of key ranges."""

import random

import pytest

from logloom.operators.reconcile import differing_rows
from logloom.plans import charges
from logloom.session import run_dir


@pytest.mark.parametrize("ranges", [1, 7, 1 << 16])
def test_differing_rows(spark, ranges):
    rng, schema = random.Random(5), "k string, a string, b int, c string"

    def side():
        return {f"k{i}": (rng.choice(["x", "x", "X", "", None]), rng.choice([1, 1, None]), "same") for i in range(300) if rng.random() < .9}

    left, right = side(), side()
    found = differing_rows(*(spark.createDataFrame([(k, *v) for k, v in table.items()], schema) for table in (left, right)), "k", ["a", "b", "c"], ranges)
    expected = {}
    for k in left.keys() | right.keys():
        changed = [c for c, x, y in zip("abc", left[k], right[k]) if str(x or "") != str(y or "")] if k in left and k in right else []
        if changed or not (k in left and k in right):
            expected[k] = (k in left, k in right, changed)
    rows = found.collect()
    assert {r.k: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected)


def test_replica_against_extract_files(spark, sf001):
    path = run_dir(spark, "extract")
    spark.read.parquet(f"{sf001}/charge_csv_lines.parquet").select("line").write.text(path)
    loaded, replica = charges.load_charge_csv(spark, sf001), charges.replicate_charge_changes(spark, sf001)
    rows = {r.detail_sn: (r.difference, r.changed_columns) for r in charges.reconcile_charges(spark, path, replica).collect()}
    left, right = ({r.detail_sn: r for r in table.collect() if r.detail_sn} for table in (loaded, replica))
    expected = {k: ("extract_only" if k in left else "replica_only", []) for k in left.keys() ^ right.keys()}
    for k in left.keys() & right.keys():
        changed = [c for c in charges.CHARGE_COLUMNS if (left[k][c] or "") != (right[k][c] or "")]
        if changed:
            expected[k] = ("changed", changed)
    assert rows == expected and charges.reconcile_charges(spark, path, loaded).count() == 0
