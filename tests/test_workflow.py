"""Test the jobs that use the wide feature table, individually and as a pipeline."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from duecast.plans import borrowers


@pytest.fixture(scope="module")
def book(medium_book):
    return medium_book


@pytest.mark.runs(plan=borrowers.extract_test_features)
def test_extract_test_features_writes_only_test_cohort(run):
    assert set(pd.read_parquet(run.output / "loans").cohort) == {"test"}
