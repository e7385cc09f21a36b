"""Preparation reruns recompute only incomplete or changed steps. Test data is synthetic."""

from unittest.mock import Mock

import pytest

from starsieve.plans import catalog
from starsieve.sources.releases import get_latest_release
from tests.support.compare import assert_rows, collect_rows
from tests.support.files import write_files


def test_completed_steps_are_reused_until_inputs_change(spark, tmp_path, monkeypatch):
    records = "".join(f"{20 + i},STAR,{i / 10}\n" for i in range(10))
    source = write_files(tmp_path / "in", {"a.csv": "u,class,redshift\n" + records})
    output = str(tmp_path / "out")
    parse = Mock(wraps=catalog.read_delivery)
    prepare = Mock(wraps=catalog._write_prepared)
    monkeypatch.setattr(catalog, "read_delivery", parse)
    monkeypatch.setattr(catalog, "_write_prepared", prepare)

    def fail_after_partial_write(release, *_):
        release.write("prepared", spark.range(99))
        raise InterruptedError

    def run(**settings) -> list[dict]:
        catalog.prepare_from_files(spark, source, output, **settings)
        return collect_rows(get_latest_release(spark, output).read("prepared"))

    prepare.side_effect = fail_after_partial_write
    with pytest.raises(InterruptedError):
        run()
    with pytest.raises(FileNotFoundError):
        get_latest_release(spark, output)

    prepare.side_effect = None
    resumed_rows = run()
    assert len(resumed_rows) == 10 and (parse.call_count, prepare.call_count) == (1, 2)
    assert run(seed=7) != resumed_rows and (parse.call_count, prepare.call_count) == (
        1,
        3,
    )
    assert run() == resumed_rows and (parse.call_count, prepare.call_count) == (1, 3)

    previous_release = get_latest_release(spark, output)
    write_files(
        tmp_path / "in", {"_redo/_b.csv": 'Redshift,note,class\n2.5,"two\nlines",QSO\n'}
    )
    late_rows = [row for row in run() if row["class_code"] == 2]
    assert [(row["u"], row["redshift"]) for row in late_rows] == [(None, 2.5)]
    assert (parse.call_count, prepare.call_count) == (2, 4)
    assert_rows(previous_release.read("prepared"), resumed_rows)
