"""Test log decoding and type conversion on synthetic lines, many deliberately malformed."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lectern.commands.decode import decode_commands, parse_typed_arguments
from lectern.commands.replay import Replay
from tests import line_by_line, made_up
from tests.line_by_line import COMMANDS
from tests.made_up import SECRET, make_log_rows, make_command_line
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    read_table_rows,
)

EDGE_CASE_LINES = [
    *[
        "",
        " ",
        "null",
        "[]",
        "{}",
        "{",
        '{"a":1}',
        '{"a":null}',
        '{"a":[]}',
        '[{"a":{}}]',
    ],
    *[
        '{"a":{}}',
        ' \t{ "a" : { } }\r\n',
        '{"":{"":""}}',
        '{"a":{}}{"a":{}}',
        '{"a":{}} x',
    ],
    *['{"a":{},}', '{"a":{"x":1,}}', "{'a':{}}", '\ufeff{"a":{}}', '{"a":{}}\u00a0'],
    *[
        '{"a":{"x":01}}',
        '{"a":{"x":NaN}}',
        '{"a":{"x":.5}}',
        '{"a":{"x":+1}}',
        '{"a":{"x":"\t"}}',
    ],
    *[
        '{"a":{"x":{}}}',
        '{"a":{},"b":{"x":[1]}}',
        '{"a":{"x":"\\q"}}',
        '{"a":{"x":True}}',
    ],
    '{"a":{"n":1.50,"e":1E+2,"z":-0,"t":true,"s":"x\\":1.0","big":123456789012345678901234}}',
    '{"a":{"x":1,"y":2,"x":null,"\\u0079":3},"b":{"x":9}}',
    '{"a":{"x":1},"b":{},"\\u0061":{"y":2}}',
    '{"user_plan":{"login":"a","limit":"x"},"user_plan":{"login":"b","limit":1,"limit":2}}',
    '{"user_plan":{"login":"a","limit":3,"limit":null}}',
    '{"user_plan":{"Login":"a","limit":1e1}}',
    '{"user":{"password":"p","newpassword":7,"secret":null,"\\ud83c\\udfa4":"\\u0000","\uffee":1}}',
    make_command_line("long", text='\\"' * 100_000, number=10**1200),
    make_command_line("wide", **{f"k{n}": n / 2 for n in range(5000)}),
]
INTEGER_STRINGS = [
    "7",
    " +7 ",
    "-0",
    "007",
    "2147483647",
    "2147483648",
    "-2147483648",
    "7.5",
    "7.0",
]
INTEGER_STRINGS += [
    "",
    " ",
    "1e1",
    "3 4",
    "\t7",
    "7\n",
    "\u0667",
    "+ 7",
    "0" * 30 + "1",
    7,
    7.0,
    True,
]
TIMESTAMP_STRINGS = [
    "2025",
    "2025-03",
    "2025-3-1",
    "2025-02-29",
    "2024-02-29",
    "0000-01-01",
    "0001-01-01",
]
TIMESTAMP_STRINGS += [
    "1582-10-10",
    "9999-12-31 23:59:59.999999",
    "2025-03-30T02:30",
    "2025-03-30 02",
]
TIMESTAMP_STRINGS += [
    "2025-03-01 24:00",
    "2025-03-01 10:00:60",
    "2025-03-01 10:00:00.",
    "2025-03-01 ",
]
TIMESTAMP_STRINGS += [
    "2025-03-01 10:00:00.1234567",
    "2025-03-01 10:00Z",
    "2025-03-01T10:00:00+01:00",
]


def _expected_decoded_row(seq, text):
    command, arguments = line_by_line.decode(text) or (None, None)
    if command is None:
        return seq, False, None, None, None
    names = sorted(arguments)
    sensitive_args = "password", "newpassword", "secret"
    redacted_args = [name for name in sensitive_args if arguments.get(name) is not None]
    values = ["***" if name in redacted_args else arguments[name] for name in names]
    return seq, True, command, names, values


def _expected_typed_row(seq, command, arguments):
    values = {
        n: line_by_line.convert(n, arguments.get(n)) for n in COMMANDS[command].required
    }
    invalid_args = sorted(name for name, value in values.items() if value is None)
    get = {}.get if invalid_args else values.get
    event = get("eventname", get("event"))
    return (
        *(seq, command, not invalid_args, invalid_args),
        *(get("start_timestamp", get("timestamp")), get("end_timestamp"), get("room")),
        *(get("rating", get("initial_evaluation")), get("limit")),
        None if get("all") is None else get("all") == "1",
        None if command == "talk" and event == "" else event,
    )


def assert_decoding_matches_reference(spark, lines):
    log_df = made_up.make_dataframe(spark, "command_log", make_log_rows(lines))
    assert_same_rows(
        decode_commands(log_df),
        [_expected_decoded_row(*row) for row in enumerate(lines, 1)],
    )
    decoded = [(seq, line_by_line.decode(text)) for seq, text in enumerate(lines, 1)]
    known_calls = [
        (seq, *call) for seq, call in decoded if call and call[0] in COMMANDS
    ]
    assert_same_rows(
        parse_typed_arguments(log_df),
        [_expected_typed_row(*call) for call in known_calls],
    )


def test_decodes_edge_case_lines(spark):
    assert_decoding_matches_reference(spark, EDGE_CASE_LINES)


def test_validates_required_arguments_for_each_command(spark):
    def get_valid_value(name):
        return "2025-01-01" if name.endswith("timestamp") else "1"

    lines = [
        make_command_line(
            command,
            **{
                name: get_valid_value(name) for name in spec.required if name != missing
            },
        )
        for command, spec in COMMANDS.items()
        for missing in (None, *spec.required)
    ]
    assert_decoding_matches_reference(spark, lines)


def test_decodes_long_command_and_argument_names(spark):
    names = ["n" * 60_000, "\u00e9" * 60_000]
    extra_arg_lines = [
        make_command_line("day_plan", timestamp="2025-01-01", **{name: 1})
        for name in names
    ]
    assert_decoding_matches_reference(
        spark, extra_arg_lines + [make_command_line(name) for name in names]
    )


@pytest.mark.parametrize("ending", ["", "\n"], ids=["plain", "escaped"])
def test_decodes_long_string_values(spark, tmp_path, ending):
    title = "t" * 20_000_001 + ending
    credentials = {"login": "ann", "password": "pw"}
    lines = [
        make_command_line(
            "organizer",
            secret=SECRET,
            newlogin="org",
            newpassword="pw",
            **{"n" * 60_000: 1},
        ),
        make_command_line(
            "user", login="org", password="pw", newlogin="ann", newpassword="pw"
        ),
        make_command_line(
            "proposal",
            **credentials,
            talk="t",
            title=title,
            start_timestamp="2025-01-01",
        ),
    ]
    log_df = spark.read.parquet(
        made_up.write_file(tmp_path / "log", "command_log", make_log_rows(lines))
    )
    title_length_df = (
        decode_commands(log_df).filter("seq = 3").selectExpr("length(arg_values[4])")
    )
    assert collect_rows(title_length_df) == [(len(title),)]
    assert collect_rows(parse_typed_arguments(log_df), "passed") == [(True,)] * 3
    assert collect_rows(Replay(log_df, SECRET).talks.selectExpr("length(title)")) == [
        (len(title),)
    ]


def test_parses_integer_and_timestamp_formats(spark):
    limit_lines = [
        make_command_line("recently_added_talks", limit=value)
        for value in INTEGER_STRINGS
    ]
    assert_decoding_matches_reference(
        spark,
        limit_lines
        + [
            make_command_line("day_plan", timestamp=value)
            for value in TIMESTAMP_STRINGS
        ],
    )


def test_randomly_corrupted_lines_match_reference(spark, small_site):
    rng = random.Random(5)
    lines = [text for _, _, text in read_table_rows(small_site, "command_log")]
    corrupt_lines = []
    for text in lines * 5:
        pos = rng.randrange(len(text) + 1)
        corrupt_lines.append(
            text[:pos]
            + rng.choice(['"', "\\", "}", ",", " ", "1", ".", ""])
            + text[pos + 1 :]
        )
    assert_decoding_matches_reference(spark, lines + corrupt_lines)


_JSON_SCALARS = st.none() | st.booleans() | st.integers() | st.floats() | st.text()
_JSON_OBJECTS = st.dictionaries(
    st.text(), st.dictionaries(st.text(), _JSON_SCALARS), max_size=2
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(_JSON_OBJECTS, min_size=20, max_size=40), st.booleans())
def test_decodes_arbitrary_json_objects(spark, objects, ensure_ascii):
    assert_decoding_matches_reference(
        spark, [json.dumps(value, ensure_ascii=ensure_ascii) for value in objects]
    )


def test_each_line_is_parsed_once(spark):
    log_df = made_up.make_dataframe(
        spark, "command_log", make_log_rows(EDGE_CASE_LINES[:12])
    ).repartition(3)
    assert get_executed_plan(parse_typed_arguments(log_df)).count("from_json") == 1
