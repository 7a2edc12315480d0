"""Tests for timestamp format and column type inference, using synthetic input data."""

from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tests.builders import make_df
from touchline.functions.value_types import common_type, infer_value_type
from touchline.plans.ratings import priced_matches

DATE_ORDER_CASES = {
    "month": (["3/14/2021 2:30:00", "03/04/2021 10:00:00"], "month_first", False, 0),
    "day": (["14/3/2021 2:30:00", "03/04/2021 10:00:00"], "day_first", False, 0),
    "iso": (
        ["2021-03-14 02:30:00", "2021-03-14T02:30:00", "3/14/2021 2:30:00"],
        "iso",
        False,
        1,
    ),
    "either": (["03/04/2021 10:00:00"], "month_first", True, 0),
    "same either way": (["04/04/2021 10:00:00", "soon"], "month_first", False, 1),
    "repeats": (
        ["13/01/2021 10:00:00"] * 3 + ["01/14/2021 10:00:00", "01/15/2021 10:00:00"],
        "day_first",
        False,
        2,
    ),
    "split": (["13/01/2021 10:00:00", "2021-01-13 10:00:00"], "day_first", True, 1),
    "losers tie": (
        ["2021-01-13 10:00:00"] * 2 + ["03/04/2021 10:00:00"],
        "iso",
        False,
        1,
    ),
    "nearly iso": (
        ["2021-3-14 02:30:00", "2021-03-14t02:30:00", "2021-02-30 02:30:00", None],
        None,
        False,
        3,
    ),
    "untidy": (
        ["0000-03-14 02:30:00", "2021-03-14 02:30:00\n", "2021-03-14 24:00:00"],
        None,
        False,
        3,
    ),
}
VALUES_BY_TYPE = {
    "boolean": ["true", "FALSE", "tRuE"],
    "bigint": ["0", "+5", "-007", str(2**63 - 1), str(-(2**63)), "0" * 30 + "1"],
    "double": [str(2**63), "1.", ".5", "-1.5e-3", "1E5", "1e-999"],
    "string": [
        " 1",
        "1 ",
        "1\n",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x1F",
        ".",
        "+",
        "e5",
        "١",
        "falſe",
        "1,5",
    ],
    None: ["", None],
}


def test_infers_narrowest_type_for_each_value(spark):
    df = make_df(
        spark,
        {"text": "string"},
        [(text,) for texts in VALUES_BY_TYPE.values() for text in texts],
    )
    actual = dict(df.select("text", infer_value_type(col("text"))).collect())
    assert actual == {
        text: type_name for type_name, texts in VALUES_BY_TYPE.items() for text in texts
    }


def test_common_type_is_unchanged_by_partial_aggregation(spark):
    cases = [
        case for size in range(1, 6) for case in combinations(VALUES_BY_TYPE, size)
    ]
    rows = [
        (case_id, index % 2, type_name)
        for case_id, case in enumerate(cases)
        for index, type_name in enumerate(case)
    ]
    types_df = make_df(spark, {"case": "int", "file": "int", "type": "string"}, rows)
    common_type_expr = common_type(col("type"))

    def get_expected_type(types):
        return (
            "double"
            if types == {"bigint", "double"}
            else "string" if len(types) > 1 else next(iter(types), None)
        )

    for input_df in (
        types_df,
        types_df.groupBy("case", "file").agg(common_type_expr.alias("type")),
    ):
        actual = dict(input_df.groupBy("case").agg(common_type_expr).collect())
        assert actual == {
            case_id: get_expected_type(set(case) - {None})
            for case_id, case in enumerate(cases)
        }
