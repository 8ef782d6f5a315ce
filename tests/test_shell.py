"""Jobs and their arguments as given in the shell."""

import pytest

from reviewlens.__main__ import find_job, job_arguments


def test_a_dataset_of_exports_can_be_named():
    pairs = ["dataset=2024", "words_dir=/words", "out_dir=/out=1"]
    assert job_arguments(find_job("analyse_dataset"), pairs) == {"dataset": "2024", "words_dir": "/words", "out_dir": "/out=1"}
