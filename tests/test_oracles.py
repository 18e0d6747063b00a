"""Every job that has expected-result SQL returns what the SQL returns, on the smallest tables
and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from editsurge.plans import dump, evaluation, history, live, training_set
from editsurge.plans.sql import available, load
from tests.compare import diff, duck, duck_rows, same, spark_rows

JOBS = {}
for module in (history, training_set, evaluation, dump, live):
    for name in available():
        if hasattr(module, name) and name not in JOBS:
            JOBS[name] = getattr(module, name)


def folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def test_every_sql_has_a_job():
    assert set(available()) == set(JOBS)


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, folder):
    df = JOBS[name](spark, folder)
    got = spark_rows(df)
    want = duck_rows(duck(folder), load(name), df.columns)
    assert same(got, want), diff(got, want)
