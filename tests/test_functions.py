from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from nightload.functions.dates import days_between, moment, month_start
from nightload.functions.flags import decode, range_flag
from nightload.functions.text import blank_to_null, fold, try_parse_int
from tests.support import frame

# This local time does not exist in the session time zone because of the daylight saving transition.
DST_GAP_TIME = datetime(2023, 3, 12, 2, 30)


@pytest.mark.parametrize(
    ("kind", "expression", "results"),
    [
        ("string", lambda: fold("x"), {" AcMe ": "acme", "\tÉ": "\tÉ", None: None}),
        (
            "string",
            lambda: blank_to_null(col("x")),
            {"": None, '""': None, " ": " ", None: None},
        ),
        (
            "string",
            lambda: try_parse_int(col("x")),
            {" -02 ": -2, "+1": 1, "-2147483648": -(2**31)},
        ),
        (
            "string",
            lambda: try_parse_int(col("x")),
            dict.fromkeys(["1.0", "1\n", "\t1", "2147483648", "٣", "", "Y"]),
        ),
        (
            "int",
            lambda: range_flag("x", 174, 178),
            {173: 0, 174: 1, 178: 1, 179: 0, None: 0},
        ),
        ("int", lambda: decode("x", {5: 1, 7: 2}), {5: 1, 7: 2, 6: None, None: None}),
        (
            "timestamp_ntz",
            lambda: month_start("x"),
            {datetime(2024, 2, 29, 23, 59): date(2024, 2, 1), None: None},
        ),
        (
            "timestamp_ntz",
            lambda: days_between(moment(DST_GAP_TIME), col("x")),
            {datetime(2023, 3, 13, 14, 30): 1.5},
        ),
    ],
)
def test_expression_returns_expected_values(spark, kind, expression, results):
    assert (
        dict(
            frame(spark, f"x {kind}", zip(results)).select("x", expression()).collect()
        )
        == results
    )
