"""Delimited files: null tokens before types, and folders whose headers differ. The files are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from epiflow.plans.enrich import ingest_facts


def test_a_folder_without_files_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    with pytest.raises(ValueError, match="no file with a header"):
        ingest_facts(spark, str(tmp_path))
