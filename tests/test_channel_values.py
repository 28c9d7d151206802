"""Test numeric parsing of training CSV lines."""

from __future__ import annotations

import pytest

from keepline.session import create_local_dataframe
from keepline.sources import channels


def test_parsed_fields_match_spark_double_cast_across_batch_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(channels, "_FIELDS_AT_ONCE", 7)
    fields = [
        "+1",
        "1.",
        ".5",
        "-0",
        "1e999",
        "-1e-999",
        "4.9e-324",
        "+.5E+3",
        "-Infinity",
        "",
        "9007199254740993",
    ]
    # The last four lines are deliberately malformed.
    lines = [*(f"1,{field},{field}" for field in fields), "1,x,2", "1,2", "", None]
    lines_df = create_local_dataframe(
        spark, [(line,) for line in lines], "line string"
    ).coalesce(1)
    validated_df = channels.validate_lines(lines_df, ["a", "b"], infinite=True)
    rows = validated_df.selectExpr(
        "label", "features", "try_cast(substring_index(line, ',', -1) AS double)"
    ).collect()
    assert repr([tuple(row[:2]) for row in rows[:-4]]) == repr(
        [(1, [row[2]] * 2) for row in rows[:-4]]
    )
    assert [tuple(row[:2]) for row in rows[-4:]] == [(None, None)] * 4


def test_declared_indicators_must_be_binary(spark, tmp_path):
    valid_path = str(tmp_path / "good")
    invalid_path = str(tmp_path / "bad")
    channels.write_training_csv(
        create_local_dataframe(spark, [(1, 2.5, 1)], "label int, x double, flag int"),
        valid_path,
    )
    channels.write_training_csv(
        create_local_dataframe(spark, [(1, 2.5, 2)], "label int, x double, flag int"),
        invalid_path,
    )
    assert channels.read_training_csv(
        spark, valid_path, ["x", "flag"], indicators=1
    ).collect() == [(1, [2.5, 1.0])]
    with pytest.raises(Exception, match="bad_feature"):
        channels.read_training_csv(
            spark, invalid_path, ["x", "flag"], indicators=1
        ).collect()
