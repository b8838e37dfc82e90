"""Edge-case tests for column expressions. All tax codes and malformed strings are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from aidlake.functions import amounts, codes, dates, text
from aidlake.session import create_small_dataframe
from aidlake.sources.framing import repair
from tests.support.compare import assert_same_rows

CASES = {
    text.clean_text: {
        None: None,
        "": None,
        " \n": "",
        "\N{NO-BREAK SPACE}\tx y\N{LINE SEPARATOR}": "x y",
        "007": "007",
    },
    text.comparable_name: {
        " Alfa  S.R.L. ": "alfa srl",
        "Caffè-2/B": "caffè 2 b",
        "...": "",
    },
    text.trigrams: {"ab": [], "aaaa": ["aaa"], "a🌱b c": ["a🌱b", "🌱b ", "b c"]},
    amounts.parse_amount: {
        **dict.fromkeys(["1000.00", "1e3", "1_000", "+1000.", ".1E+0_4"], 1000.0),
        **dict.fromkeys([None, "", "1,5", "1d", "0x1p3", ".", "1e", "١"], 0.0),
        **dict.fromkeys(["1__0", "_1", "1_.0"], 0.0),
        "-Infinity": -math.inf,
        "+INF": math.inf,
        "1e999": math.inf,
        "-nan": math.nan,
    },
    amounts.parse_decimal_comma: {
        "1234,5": 1234.5,
        "-1.234,50": -1234.5,
        **dict.fromkeys(["12.34,5", "1,234"]),
    },
    dates.filing_year: {
        **dict.fromkeys(["2022-01-01", "2022", "2022-99-99"], 2022),
        **dict.fromkeys([None, "", "202", "01/02/2022", "2_22", "20.2", "٢٠٢٢"], 0),
        "01022022": 102,
        "-12 x": -12,
        "+7\xa0\xa0x": 7,
    },
    dates.iso_date: {
        "2020-02-29T10:00": date(2020, 2, 29),
        "2021-02-29": None,
        "2021-2-3": None,
    },
    dates.day_first_date: {
        **dict.fromkeys(["01/02/2022", "01022022"], date(2022, 2, 1)),
        "01/022022": None,
    },
    codes.normalize_tax_code: {
        "it 12345678903": "12345678903",
        "345678903": "00345678903",
        "IT1": "IT1",
    },
    codes.tax_code_status: {
        "12345678903": "company",
        "12345678901": "bad_check_digit",
        "AAABBB80A01Z000X": "person",
        "": "empty",
        "12345678903\n": "malformed",
    },
    codes.sector_levels: {
        "c.08.3": ["C", "C.08", "C.08.3"],
        "C": ["C"],
        "C.": ["unknown"],
        None: ["unknown"],
    },
}


def test_repair_removes_only_illegal_control_characters():
    assert repair(b"a\x02&#2;&#031;&#x1f;&#xB;&#00;b") == (b"ab", 1, 5)
    allowed = b"\t\n\r\xff&#9;&#10;&#32;&#xBC;&#xEF;&amp;#2;&#;&#X1;"
    assert repair(allowed) == (allowed, 0, 0)
    assert repair(b"&#\x012; &#&#1;2;") == (b"&#2; &#2;", 1, 1)


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_expression_handles_edge_cases(spark, function):
    input_df = create_small_dataframe(
        spark, [(value,) for value in CASES[function]], "value string"
    )
    assert_same_rows(
        input_df.select("value", function(col("value"))), CASES[function].items()
    )
