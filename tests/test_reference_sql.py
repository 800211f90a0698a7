"""Every query with reference SQL returns exactly the SQL's rows (as a multiset) and columns."""

import pytest

from strata import jobs
from strata.sql import available, reference_sql
from tests.compare import duck, duck_rows, normalise, spark_rows
from tests.conftest import data_root

DATASETS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, name, dataset):
    data_dir = f"{data_root()}/{dataset}"
    df = getattr(jobs, name)(spark, data_dir)
    columns, expected = duck_rows(duck(data_dir), reference_sql(name))
    assert df.columns == columns
    assert normalise(spark_rows(df)) == normalise(expected)
