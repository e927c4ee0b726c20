"""Jobs that train a network and a forest do both at the same time."""

import threading

import pytest

from faultline.plans import files


class BothStarted(Exception):
    """Raised once both trainings are under way, so that neither has to be finished."""


@pytest.fixture()
def meet():
    both = threading.Barrier(2, timeout=20)

    def wait(*args, **kwargs):
        both.wait()
        raise BothStarted

    return wait


def test_file_job_learns_from_both_files_at_once(spark, sf0001, scratch, monkeypatch, meet):
    monkeypatch.setattr(files, "write_csv", lambda table, path: path)
    monkeypatch.setattr(files, "learn_from_file", meet)
    with pytest.raises(BothStarted):
        files.csv_file_workflow(spark, sf0001, scratch)
