"""Parse log lines such as ``{"attendance": {"login": "x", "password": "y", "talk": "z"}}``.

A line is well-formed if it is exactly one non-empty JSON object whose values are objects of
scalars. Its first key is the command name. Numbers and booleans are read as their JSON text, and
duplicate keys resolve to the last value. A malformed line yields nulls and never fails the job.

All parsing runs row by row inside the JVM and supports both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.commands import protocol
from lectern.functions.parsing import parse_integer, parse_timestamp

# ``from_json`` accepts concatenated objects and nested values, reformats numbers and rejects long
# keys, so lines are validated and tokenized with regexes instead. Possessive quantifiers keep
# matching linear and avoid stack overflows on very long lines.
_SPACE = r"[ \t\r\n]*+"
_UNCLOSED_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_STRING = f'{_UNCLOSED_STRING}"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"


def _members(value_pattern: str) -> str:
    member_pattern = f"{_STRING}{_SPACE}:{_SPACE}(?:{value_pattern}){_SPACE}"
    return f"{member_pattern}(?:,{_SPACE}{member_pattern})*+"


_ARGUMENTS = rf"\{{{_SPACE}(?:{_members(f'{_STRING}|{_NUMBER}|true|false|null')})?+\}}"
_WELL_FORMED = rf"\A{_SPACE}\{{{_SPACE}{_members(_ARGUMENTS)}\}}{_SPACE}\z"

# In a well-formed line, ``_MEMBER`` matches a command with its arguments, and ``_TOKEN`` matches
# a key or value within it. String tokens keep their opening quote to distinguish them from null.
_MEMBER = rf'{_STRING}[^{{]++(?:{_STRING}|[^"}}]++)*+'
_TOKEN = rf'({_UNCLOSED_STRING}|[\w.+-]++)"?+'

# Fast path: nearly all lines are "plain", meaning one command with known arguments, each an
# unsigned integer or a non-empty string without escapes. A regex with one capture group per
# argument is several times faster than tokenizing. A repeated group keeps its last match.
_PLAIN_VALUE = r'"?+((?<=")[^"\\\x00-\x1f]++(?=")|(?<!")(?:0|[1-9]\d*+)(?!"))"?+'
_PLAIN_MEMBER = (
    '"(?:' + "|".join(f'{name}": ?+{_PLAIN_VALUE}' for name in protocol.ARGUMENTS) + ")"
)
_PLAIN_LINE = rf'\A\{{"(\w++)": ?+\{{(?:{_PLAIN_MEMBER}(?:, ?+(?=")|(?=\}})))*+\}}\}}\z'
# The array element holding each argument after a plain line is split; empty if it is missing.
_CAPTURED_ARGUMENTS = {
    name: f"p[{index}]" for index, name in enumerate(protocol.ARGUMENTS, 1)
}
_MASK = "***"

# Argument sets are stored as bitmasks, which are much cheaper per row than arrays of names.
_ARGUMENT_BITS = {name: 1 << index for index, name in enumerate(protocol.ARGUMENTS)}
_INVALID_NAMES_SQL = ", ".join(
    f"if(faults & {bit} > 0, '{name}', '')" for name, bit in _ARGUMENT_BITS.items()
)
INVALID_ARGUMENTS_SQL = f"array_remove(array({_INVALID_NAMES_SQL}), '')"


def _let_sql(value: str, name: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``.

    The lambda also keeps a wide expression out of whole-stage code generation, which would
    produce one huge method that the JVM is very slow to optimize.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def _decode_token_sql(token: str) -> str:
    """Build SQL to decode a ``_TOKEN`` of any length, using the JSON parser only to unescape."""
    json_options = f"map('maxStringLen', '{2**31 - 1}')"
    unescaped = (
        f"""from_json('[' || {token} || '"]', 'array<string>', {json_options})[0]"""
    )
    return rf"""CASE WHEN contains({token}, '\\') THEN {unescaped}
                     WHEN startswith({token}, '"') THEN substring({token}, 2)
                     WHEN {token} <> 'null' THEN {token} END"""


def _command_struct_sql(arguments_sql: str) -> str:
    """Build SQL for a struct of a line's command and arguments, or null if it is malformed.

    ``arguments_sql`` builds the arguments from ``given``, an array of ``name, place, value``
    structs in reverse order of appearance.
    """
    tokens = f"transform(regexp_extract_all(member, r'{_TOKEN}'), token -> {_decode_token_sql('token')})"
    members = (
        f"transform(regexp_extract_all(line, r'{_MEMBER}', 0), member -> {tokens})"
    )
    command_tokens = _let_sql(
        members, "m", "element_at(filter(m, c -> c[0] = m[0][0]), -1)"
    )
    entry = "struct(c[place] AS name, place, c[place + 1] AS value)"
    entries = (
        f"transform(array_remove(sequence(size(c) - 2, -1, -2), -1), place -> {entry})"
    )
    command_struct = (
        f"struct(c[0] AS key, {_let_sql(entries, 'given', arguments_sql)} AS value)"
    )
    return f"if(line RLIKE r'{_WELL_FORMED}', {_let_sql(command_tokens, 'c', command_struct)}, NULL)"


def _parse_lines(log: DataFrame, plain_sql: str, general_sql: str) -> DataFrame:
    """Replace the ``line`` column with the parsed ``command`` and ``args``.

    ``plain_sql`` builds ``args`` from the ``_CAPTURED_ARGUMENTS`` of a plain line. Other lines
    fall back to ``general_sql``, which is passed to ``_command_struct_sql``. The generator blocks
    predicate pushdown, so each line is parsed exactly once.
    """
    group_refs = r"\n".join(
        f"${group}" for group in range(1, len(_CAPTURED_ARGUMENTS) + 2)
    )
    captures = (
        rf"split(regexp_replace(line, r'{_PLAIN_LINE}|(?s).++', '{group_refs}'), '\n')"
    )
    parse_sql = f"if(p[0] <> '', struct(p[0] AS key, {plain_sql} AS value), {_command_struct_sql(general_sql)})"
    command_struct = _let_sql(captures, "p", parse_sql)
    return log.selectExpr(
        "*", f"inline(array({command_struct})) AS (command, args)"
    ).drop("line")


def extract_known_arguments(log: DataFrame) -> DataFrame:
    """Extract ``command`` and an ``args`` struct with a string field per protocol argument."""
    plain_fields = (
        f"if({capture} = '', NULL, {capture}) AS `{name}`"
        for name, capture in _CAPTURED_ARGUMENTS.items()
    )
    last_value_template = (
        "get(given, int(array_position(given.name, '{0}')) - 1).value AS `{0}`"
    )
    general_fields = map(last_value_template.format, _CAPTURED_ARGUMENTS)
    return _parse_lines(
        log,
        f"struct({', '.join(plain_fields)})",
        f"struct({', '.join(general_fields)})",
    )


def _plain_arguments_sql() -> str:
    """Build SQL for the sorted ``names`` and masked ``texts`` of a plain line's arguments."""
    names, values = [], []
    for name, capture in sorted(_CAPTURED_ARGUMENTS.items()):
        is_confidential = name in protocol.CONFIDENTIAL_ARGUMENTS
        names.append(f"if({capture} = '', '', '{name}')")
        values.append(
            f"if({capture} = '', '', '{_MASK}')" if is_confidential else capture
        )
    names, values = (
        f"array_remove(array({', '.join(exprs)}), '')" for exprs in (names, values)
    )
    return f"struct({names} AS names, {values} AS texts)"


def _general_arguments_sql() -> str:
    """Build SQL for the sorted argument ``names`` and masked ``texts`` of any well-formed line."""
    last_per_name = "filter(sorted, (e, i) -> NOT e.name <=> get(sorted, i + 1).name)"
    is_confidential = f"e.name IN {protocol.sql_list(protocol.CONFIDENTIAL_ARGUMENTS)}"
    masked_value = f"if({is_confidential} AND e.value IS NOT NULL, '{_MASK}', e.value)"
    arguments_struct = f"struct(entries.name AS names, transform(entries, e -> {masked_value}) AS texts)"
    return _let_sql(
        _let_sql("sort_array(given)", "sorted", last_per_name),
        "entries",
        arguments_struct,
    )


def decode_commands(log: DataFrame) -> DataFrame:
    """Return each line's command and all its arguments, sorted by name, with credentials masked."""
    return _parse_lines(
        log.select("seq", "line"), _plain_arguments_sql(), _general_arguments_sql()
    ).selectExpr(
        "seq",
        "command IS NOT NULL AS well_formed",
        "command",
        "args.names AS arg_names",
        "args.texts AS arg_values",
    )


def _required_arguments_mask() -> Column:
    """Return the bitmask of the command's required arguments, or null for an unknown command."""
    entries = (
        f"'{name}', {sum(_ARGUMENT_BITS[argument] for argument in command.required)}"
        for name, command in protocol.COMMANDS.items()
    )
    return F.expr(f"try_element_at(map({', '.join(entries)}), command)")


def _cast_argument_sql(argument: str) -> str:
    """Build SQL to cast an argument to its type; null if invalid or not used by the command."""
    value = f"args.`{argument}`"
    if argument in protocol.INTEGER_ARGUMENTS:
        value = parse_integer(value)
    elif argument in protocol.TIMESTAMP_ARGUMENTS:
        value = parse_timestamp(value)
    return (
        f"if(required & {_ARGUMENT_BITS[argument]} > 0, {value}, NULL) AS `{argument}`"
    )


def parse_commands(log: DataFrame) -> DataFrame:
    """Parse each line into one row with the command's required arguments as typed columns.

    ``other_login`` is the account that a command creates, befriends or names as speaker.
    ``faults`` is a bitmask of the missing, null or malformed arguments (``INVALID_ARGUMENTS_SQL``
    lists their names). ``usable`` is true if the command is known and has no invalid arguments.
    Authorization and value ranges are not checked.
    """
    null_mask = " | ".join(
        f"if(a.`{name}` IS NULL, {bit}, 0)" for name, bit in _ARGUMENT_BITS.items()
    )
    columns = f"""
        required & ({null_mask}) AS faults,
        coalesce(a.login, a.login1) AS login,
        a.password AS password,
        a.secret AS secret,
        coalesce(a.newlogin, a.login2, a.speakerlogin) AS other_login,
        a.newpassword AS newpassword,
        a.talk AS talk_id,
        a.title AS title,
        coalesce(a.start_timestamp, a.`timestamp`) AS start_ts,
        a.end_timestamp AS end_ts,
        a.room AS room,
        coalesce(a.rating, a.initial_evaluation) AS grade,
        a.`limit` AS row_limit,
        a.`all` = '1' AS all_grades,
        if(command = 'talk' AND a.eventname = '', NULL, coalesce(a.eventname, a.event)) AS event_id
    """
    typed_fields = ", ".join(map(_cast_argument_sql, protocol.ARGUMENTS))
    row_sql = _let_sql(f"struct({typed_fields})", "a", f"struct({columns})")
    calls = extract_known_arguments(log).withColumn(
        "required", _required_arguments_mask()
    )
    parsed = calls.selectExpr(
        "seq", "ingest_ts", "command", f"inline(array({row_sql}))"
    )
    return parsed.withColumn("usable", F.expr("faults <=> 0"))


def parse_typed_arguments(log: DataFrame) -> DataFrame:
    """Return each known command's validation result and, if it passed, its typed arguments."""
    value_columns = (
        "start_ts",
        "end_ts",
        "room",
        "grade",
        "row_limit",
        "all_grades",
        "event_id",
    )
    return (
        parse_commands(log)
        .filter(protocol.IS_KNOWN)
        .selectExpr(
            "seq",
            "command",
            "usable AS passed",
            f"{INVALID_ARGUMENTS_SQL} AS bad_arguments",
            *(f"if(usable, {name}, NULL) AS {name}" for name in value_columns),
        )
    )
