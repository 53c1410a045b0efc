"""Test parsing of price lines, company lists and vendor payloads. The malformed inputs are synthetic."""

import json

from closebook.sources import vendor
from closebook.sources.csv_files import (
    PRICE_COLUMNS,
    parse_price_lines,
    read_company_list,
)
from tests.building import day, instant
from tests.comparing import assert_same_rows


def parse_lines(frame, lines):
    return parse_price_lines(frame("line_text string", [(line,) for line in lines]))


def parse_vendor_responses(frame, responses):
    date_range = day("2025-01-01"), day("2025-12-31")
    rows = [
        (i, i, "A", *date_range, 1, status, instant("2026-01-05"), payload)
        for i, (status, payload) in enumerate(responses)
    ]
    return vendor.parse_responses(frame("vendor_responses", rows))


def test_line_status_reports_first_validation_failure(frame):
    expected = {
        "A,A,2025-01-02": "malformed",
        "A,A,2025-01-02,5,": "malformed",
        'A,"A,2025-01-02,5': "malformed",
        '"A,A",2025-01-02,5': "malformed",
        "A,,2025-02-30,N/A": "no_ticker",
        'A,"",2025-01-02,5': "no_ticker",
        "A,A,2025-02-30,N/A": "bad_date",
        "A,A,2025-1-2,5": "bad_date",
        "A,A,2025-01-02, 5": "bad_close",
        'A,A,2025-01-02,"4,5"': "bad_close",
        "A,A,2025-01-02,Infinity": "bad_close",
        "A,A,2025-01-02,0": "bad_close",
    }
    rows = parse_lines(frame, [*expected, "", ",".join(PRICE_COLUMNS)]).collect()
    assert {row.line_text: row.status for row in rows} == expected
    assert all(row[column] is None for row in rows for column in PRICE_COLUMNS)


def test_valid_lines_preserve_text_verbatim(frame):
    expected = {
        ",007,2025-01-02,4.5e+01": (None, "007", day("2025-01-02"), 45),
        "a, A ,2024-02-29,.5": ("a", " A ", day("2024-02-29"), 0.5),
        '"","B,""C""","2025-01-02","9"': (None, 'B,"C"', day("2025-01-02"), 9),
    }
    rows = parse_lines(frame, expected).select("line_text", *PRICE_COLUMNS).collect()
    assert {row[0]: row[1:] for row in rows} == expected


def test_only_well_formed_payloads_are_readable(frame):
    valid_body = '{"results": [{"t": 0, "c": 1}]}'
    expected = {
        (None, None): "no_answer",
        (429, valid_body): "throttled",
        (502, valid_body): "failed",
        (200, None): "unreadable",
        (200, valid_body[:-1]): "unreadable",
        (200, valid_body + " trailing"): "unreadable",
        (200, f"{valid_body}, {valid_body}"): "unreadable",
        (200, f"[{valid_body}]"): "unreadable",
        (200, valid_body + '],"x":[1'): "unreadable",
        (200, valid_body + '], "complete": true}'): "unreadable",
        (200, valid_body + ',{"seal": ""}]}'): "unreadable",
        (200, '{}],"bodies":[{},' + valid_body): "unreadable",
        (200, '{"seal": [1], "results": [{}]}'): "ok",
        (200, '{"results": {}}'): "unreadable",
        (200, '{"results": null}'): "empty",
        (200, "{}"): "empty",
        (200, f"\n {valid_body} \n"): "ok",
        (200, '{"results": [' + ",".join(["{}"] * vendor.ITEM_LIMIT) + "]}"): "capped",
    }
    assert {
        (row.http_status, row.payload): row.outcome
        for row in parse_vendor_responses(frame, expected).collect()
    } == expected


def test_invalid_items_are_rejected_without_dropping_valid_items(frame):
    items = [
        '{"t": 0, "c": 2}',
        "7",
        '{"t": 0.5, "c": 2}',
        '{"t": 0, "c": "2"}',
        '{"c": 3, "t": 86400000}',
    ]
    items.append(json.dumps('{"t": 172800000, "c": 4}'))
    parsed = parse_vendor_responses(
        frame, [(200, '{"results": [' + ", ".join(items) + "]}")]
    )
    quotes = vendor.extract_quotes(parsed).select("trade_date", "close_price")
    assert sorted(quotes.collect()) == [(day("1970-01-01"), 2), (day("1970-01-02"), 3)]
    assert sorted(row.item_no for row in vendor.unusable_items(parsed).collect()) == [
        1,
        2,
        3,
        5,
    ]


def test_company_list_handles_mixed_line_endings_and_preserves_quoted_newlines(
    spark, tmp_path
):
    files = {
        "mixed.csv": b'company_name,symbol\nI,A\r\n\r\n"a\r\nb","B"\r\n"c\nd\re", C \n"",D\r5" disks,"E\r"\n,\nCut',
        "exported.csv": b'\xef\xbb\xbf"company_name","symbol"\r\n"x\r\n""y"", z",F,extra\r\n',
        "empty.csv": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        ("I", "A"),
        ("a\r\nb", "B"),
        ("c\nd\re", " C "),
        (None, "D"),
        ('5" disks', "E\r"),
        (None, None),
    ]
    expected += [("Cut", None), ('x\r\n"y", z', "F")]
    assert_same_rows(read_company_list(spark, str(tmp_path)).collect(), expected)
