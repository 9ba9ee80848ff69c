from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit

from creditflow.functions import amounts, codes, dates, markup, text


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def assert_maps(request, spark, set_conf):
    """Check a column function against a mapping of input strings to expected results."""
    set_conf({"spark.sql.ansi.enabled": request.param})

    def check(column_fn, expected):
        input_df = spark.range(1).select(explode(lit(list(expected))).alias("text"))
        assert (
            dict(input_df.select("text", column_fn(col("text"))).collect()) == expected
        )

    return check


def test_amounts_are_rounded_half_away_from_zero(assert_maps):
    expected = {
        "100,50": "100.50",
        " 7\t": "7",
        "2.345": "2.35",
        "-2.345": "-2.35",
        "+.5": "0.5",
        "1e3": "1000",
    }
    assert_maps(
        amounts.amount, {raw: Decimal(value) for raw, value in expected.items()}
    )


def test_unparseable_amounts_default_to_zero(assert_maps):
    unparseable = [
        None,
        "",
        "1.234,56",
        "N/D",
        "NaN",
        "5d",
        "5\0",
        "١٢",
        "1" * 17,
        "9" * 16 + ".995",
        "1e999999999",
    ]
    assert_maps(amounts.readable_amount, dict.fromkeys(unparseable))
    assert_maps(amounts.amount, dict.fromkeys([*unparseable, "1e-999999999"], 0))


def test_account_and_contract_keys_handle_control_characters_differently(assert_maps):
    padded = " \t12345678901234567890\0 "
    assert_maps(
        text.account_key,
        {padded: "1234567890123456789", "\t 1": " 1", " ": "", None: None},
    )
    assert_maps(text.contract_key, {padded: "\t123456789012345678", None: None})


def test_zero_padding_truncates_long_strings_to_prefix_or_suffix(assert_maps):
    assert_maps(
        lambda c: text.zero_pad_keep_first(c, 4),
        {" 7 ": "0007", "12345": "1234", "": "0000", None: None},
    )
    assert_maps(
        lambda c: text.zero_pad_keep_last(c, 4),
        {" 7 ": "0007", "12345": "2345", "": "0000", None: None},
    )
    assert_maps(codes.control_type, {"1": "01", "104": "04", "": "0", None: None})


def test_first_integer(assert_maps):
    assert_maps(
        text.first_integer,
        {"00006": 6, " -45": -45, "- 3": 3, "1 999": 1, "n/a": 0, None: 0},
    )


def test_join_fields_keeps_null_fields_and_does_not_quote(assert_maps):
    assert_maps(lambda c: text.join_fields(";", c, c), {None: ";", 'a;"': 'a;";a;"'})


def test_dump_date_parsing(assert_maps):
    date_strings = [
        "2026-05-01",
        " 2026-05-01T23:59:59-03:00",
        "2026-5-1",
        "01/05/2026 10:00",
        "01-MAY-2026",
        "01-may-26",
    ]
    unparseable = [
        None,
        "",
        "2026-02-30",
        "31-APR-26",
        "2026-5-1 x",
        "01.05.2026",
        "01-MAI-26",
        "2026",
        "0000-01-01",
    ]
    expected = {
        **dict.fromkeys(date_strings, date(2026, 5, 1)),
        **dict.fromkeys(unparseable),
    }
    assert_maps(dates.dump_date, {**expected, "31-DEC-99": date(2099, 12, 31)})


def test_business_date_uses_file_name_and_falls_back_to_header(assert_maps):
    dates_by_name = {
        "a_20260430_20260609.xml": "20260430",
        "a_202606011530.xml": "20260601",
        "a_0042.xml": "2026-05",
    }
    assert_maps(
        lambda name: dates.derive_business_date(name, lit(" 2026-05")), dates_by_name
    )
    assert_maps(
        lambda header: dates.derive_business_date(lit("a.xml"), header),
        {" ": "UNKNOWN", None: "UNKNOWN"},
    )


def test_attributes_are_escaped_once_and_omitted_when_blank(assert_maps):
    expected = {
        None: "",
        "  ": "",
        " x ": ' A=" x "',
        "&amp;<>\"'": ' A="&amp;amp;&lt;&gt;&quot;&apos;"',
    }
    assert_maps(lambda _: markup.render_attributes({"A": "text"}), expected)


def test_accepts_only_valid_xml_characters(assert_maps):
    assert_maps(
        markup.only_xml_characters,
        {valid: valid for valid in ("", "a\t\r\n", "\x7f\U0001f600", None)},
    )
    for forbidden in "\x00\x1f\uffff":
        with pytest.raises(Exception, match="XML forbids"):
            assert_maps(markup.only_xml_characters, {forbidden: forbidden})


def test_rejects_boundaries_of_forbidden_character_ranges(assert_maps):
    assert_maps(markup.only_xml_characters, {valid: valid for valid in " \ufffd"})
    for forbidden in "\x08\x0b\x0c\x0e\ufffe":
        with pytest.raises(Exception, match="XML forbids"):
            assert_maps(markup.only_xml_characters, {f"a{forbidden}b": None})


def test_extract_attribute_value_distinguishes_empty_from_missing(assert_maps):
    expected = {
        '<Op Tp="">': "",
        '<Op XTp="1">': None,
        '<Op Tp="cut': None,
        '<Op Tp="&amp;" Tp="2">': "&amp;",
    }
    assert_maps(lambda line: markup.extract_attribute_value(line, "Tp"), expected)
