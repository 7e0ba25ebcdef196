"""Each job with a DuckDB statement returns exactly what the statement returns."""

import os

import pytest

from ridewise.plans import batch, demand, files, fleet, messages, model, report, windows
from tests.compare import assert_same

MODULES = {"batch": batch, "demand": demand, "fleet": fleet, "windows": windows, "messages": messages, "files": files,
           "report": report, "model": model}

PAIRS = sorted((m, name) for m, mod in MODULES.items() for name in dir(mod)
               if callable(getattr(mod, name)) and hasattr(mod, name.upper() + "_SQL"))


def test_pairs_found():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", PAIRS)
def test_job_matches_sql(spark, data_root, folder, module, name):
    data_dir = os.path.join(data_root, folder)
    mod = MODULES[module]
    df = getattr(mod, name)(spark, data_dir)
    assert_same(df, getattr(mod, name.upper() + "_SQL"), data_dir)
