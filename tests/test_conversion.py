import random
import struct
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from feedweir.functions.conversion import convert
from tests.support import assert_rows_equal

INF, NAN = float("inf"), float("nan")
NUMERIC = "decimal(38,8)"

CASES = {
    ("string", "int"): [
        ("7", 7),
        (" +007 ", 7),
        ("-2147483648", -(2**31)),
        ("2147483648", None),
        ("2.7", None),
        ("1e3", None),
        ("１２", None),
        ("\t1", None),
        ("1\n", None),
        ("", None),
        (" ", None),
        ("1L", None),
        (None, None),
    ],
    ("string", "smallint"): [("32767", 32767), ("32768", None)],
    ("string", NUMERIC): [
        ("5.", Decimal(5)),
        (".5", Decimal("0.5")),
        ("2.5E-2", Decimal("0.025")),
        (" -1e3 ", Decimal(-1000)),
        ("0.000000005", Decimal("1e-8")),
        ("-0.000000005", Decimal("-1e-8")),
        ("1e-999999999", Decimal(0)),
        ("0e999", Decimal(0)),
        ("9" * 30, Decimal("9" * 30)),
        ("0" * 50 + "1", Decimal(1)),
        ("1e30", None),
        ("1e999999999", None),
        ("NaN", None),
        ("1,200", None),
        (".", None),
    ],
    ("string", "double"): [
        ("0.1", 0.1),
        ("1e999", None),
        ("Infinity", None),
        ("1d", None),
        ("0x1p3", None),
    ],
    ("string", "boolean"): [
        (" Yes ", True),
        ("ON", True),
        ("t", True),
        ("1", True),
        ("Off", False),
        ("n", False),
        ("0", False),
        ("maybe", None),
        ("tr", None),
        ("-88", None),
        ("yesno", None),
    ],
    ("string", "date"): [
        (" 2020-02-29 ", date(2020, 2, 29)),
        ("0001-01-01", date(1, 1, 1)),
        ("2021-02-29", None),
        ("2020-2-3", None),
        ("0000-01-01", None),
        ("2020-02-03 04:05:06", None),
        ("2020", None),
    ],
    ("string", "timestamp_ntz"): [
        ("2020-02-03", datetime(2020, 2, 3)),
        ("2020-03-08 02:30:00", datetime(2020, 3, 8, 2, 30)),
        ("2020-02-03 25:00:00", None),
        ("2020-02-03T04:05:06Z", None),
    ],
    ("double", "int"): [
        (2.5, 2),
        (3.5, 4),
        (-2.7, -3),
        (3e9, None),
        (NAN, None),
        (INF, None),
    ],
    ("double", "bigint"): [
        (2.5, 2),
        (1.2345678901234568e18, 1234567890123456800),
        (2.0**63, None),
    ],
    ("double", NUMERIC): [
        (0.123456785, Decimal("0.12345679")),
        (-1.5e-8, Decimal("-2e-8")),
        (4e-9, Decimal(0)),
        (2e23, Decimal("2e23")),
        (1e30, None),
        (NAN, None),
        (-INF, None),
    ],
    ("double", "float"): [(0.5, 0.5), (1e300, None), (INF, INF)],
    ("float", NUMERIC): [(123.456, Decimal("123.456"))],
    (NUMERIC, "int"): [
        (Decimal("2.5"), 3),
        (Decimal("-2.5"), -3),
        (Decimal("0.4"), 0),
        (Decimal("3e9"), None),
    ],
    (NUMERIC, "double"): [(Decimal("0.1"), 0.1)],
    (NUMERIC, "string"): [(Decimal("1e-8"), "0.00000001")],
    ("bigint", "smallint"): [(5, 5), (40000, None)],
    ("int", "boolean"): [(1, None)],
    ("timestamp_ntz", "date"): [(datetime(2020, 1, 1, 23, 59), date(2020, 1, 1))],
    ("date", "timestamp_ntz"): [(date(2020, 1, 1), datetime(2020, 1, 1))],
    ("timestamp_ntz", "string"): [
        (datetime(2020, 1, 1, 0, 0, 1, 500000), "2020-01-01 00:00:01.5")
    ],
    ("timestamp", "timestamp_ntz"): [
        (datetime(2020, 11, 1, 9, 30, tzinfo=UTC), datetime(2020, 11, 1, 9, 30))
    ],
    ("timestamp_ntz", "timestamp"): [
        (datetime(2020, 3, 8, 2, 30), datetime(2020, 3, 8, 2, 30, tzinfo=UTC))
    ],
    ("array<string>", "string"): [(["", None], '["",null]'), (None, None)],
}


@pytest.mark.parametrize("lenient_session", [False, True])
@pytest.mark.parametrize(("source", "target"), CASES)
def test_convert_follows_database_cast_semantics(
    frame, settings, source, target, lenient_session
):
    if lenient_session:
        settings(
            {
                "spark.sql.ansi.enabled": "false",
                "spark.sql.session.timeZone": "America/Los_Angeles",
            }
        )
    values, expected = zip(*CASES[source, target], strict=True)
    converted_col = convert(
        col("value"), DataType.fromDDL(source), DataType.fromDDL(target)
    )
    result_df = frame(enumerate(values), f"case int, value {source}").select(
        "case", converted_col
    )
    assert result_df.dtypes[1][1] == target
    assert_rows_equal(result_df, enumerate(expected))


def test_double_to_decimal_rounds_shortest_representation(frame):
    rng = random.Random(1)
    numbers = [round(rng.uniform(-10, 10), rng.randint(0, 12)) for _ in range(3000)]
    numbers += [
        float(f"{rng.randint(1, 10**rng.randint(1, 15))}e{rng.randint(-12, 16)}")
        for _ in range(6000)
    ]
    numbers += [rng.random() * 10 ** rng.randint(0, 30) for _ in range(9000)]
    numbers += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000)]
    numbers += [2.0**exponent for exponent in range(-40, 101)]

    def to_expected_decimal(number):
        if abs(number) < 1e30:
            return Decimal(repr(number)).quantize(
                Decimal("1e-8"), ROUND_HALF_UP, Context(prec=60)
            )
        return None

    converted_col = convert(
        col("value"), DataType.fromDDL("double"), DataType.fromDDL(NUMERIC)
    )
    result_df = frame([(number,) for number in numbers], "value double").select(
        "value", converted_col
    )
    assert_rows_equal(
        result_df, [(number, to_expected_decimal(number)) for number in numbers]
    )
