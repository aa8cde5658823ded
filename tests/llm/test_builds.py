from functools import partial

import pytest

from atrium.llm.builds import Build
from atrium.scratch import written
from tests.support import collect_sorted_tuples


def test_resumed_build_reruns_only_incomplete_step(spark, tmp_path):
    numbers_df = written(spark.range(5), str(tmp_path / "numbers"))
    build_path = str(tmp_path / "build")

    def write_then_interrupt(output_path):
        written(spark.range(99), output_path)
        raise InterruptedError

    initial_build = Build(spark, build_path, [numbers_df])
    initial_build.step("odd", partial(written, numbers_df.filter("id % 2 = 1")))
    with pytest.raises(InterruptedError):
        initial_build.step("large", write_then_interrupt)

    resumed_build = Build(spark, build_path, [numbers_df])
    odd_df = resumed_build.step("odd", write_then_interrupt)
    assert collect_sorted_tuples(
        resumed_build.step("large", partial(written, odd_df.filter("id > 1")))
    ) == [(3,)]
    assert [(step.name, step.n_rows, step.resumed) for step in resumed_build.steps] == [
        ("odd", 2, True),
        ("large", 1, False),
    ]


def test_build_rejects_changed_input(spark, tmp_path):
    table_path = str(tmp_path / "numbers")
    build_path = str(tmp_path / "build")
    Build(spark, build_path, [written(spark.range(0), table_path)])
    spark.range(1).write.parquet(table_path, mode="append")
    with pytest.raises(ValueError, match="other input"):
        Build(spark, build_path, [spark.read.parquet(table_path)])
