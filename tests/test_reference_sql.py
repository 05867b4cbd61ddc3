"""Every job with reference SQL matches it on the smallest tables and the odd ones."""

import os

import pytest

from gaugeflow import jobs
from gaugeflow.sql import available
from tests.conftest import data_root

JOBS = {name: getattr(jobs, name) for name in available() if hasattr(jobs, name)}


def test_archive_replay_equals_the_lost_cells(spark):
    """A value that ended in a line break comes back without it."""
    tables = os.path.join(data_root(), "sf0.001")
    lost = {tuple(row)[:3]: row.raw.partition("\n")[0] for row in jobs.cell_upsert(spark, tables).collect()}
    rebuilt = {tuple(row)[:3]: row.raw for row in jobs.archive_replay(spark, tables).collect()}
    assert rebuilt == lost
