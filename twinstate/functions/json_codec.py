"""JSON codec of turbine states and twins, as Spark column expressions.

Decoding parses each payload once with ``from_json`` into string fields
(so a wind speed given as ``"40"`` survives), then types and checks each
field with built-in expressions.  Nothing here leaves the JVM.

Decoding rules:

* the payload must be exactly one JSON object: no single quotes, no bare
  ``NaN`` tokens, not an array, not the text ``null``, not empty;
* ``timestamp`` keeps a JSON string's text verbatim (``""`` stays ``""``),
  any other JSON value as its JSON text;
* ``wind_speed_mph`` is a JSON number or a string holding a decimal number
  (``"40"`` gives 40.0, ``"NaN"`` gives NaN); ``""``, null or missing give
  null; anything else is a ``bad_number``;
* ``power`` must be exactly ``ON`` or ``OFF`` and ``type`` exactly
  ``DESIRED`` or ``REPORTED``; ``""``, null or missing give null; anything
  else is a ``bad_enum``;
* unknown fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from twinstate.schemas import POWER_VALUES, STATE_FIELDS, TYPE_VALUES

# Field that is null in a parsed object, unless the text is malformed; see _flat_object.  It also
# marks the closing element put behind a payload; see _sole_object.
END = "_end"

_RAW_STATE = T.StructType(
    [T.StructField(name, T.StringType()) for name in STATE_FIELDS]
    + [T.StructField(END, T.StringType())])

_RAW_TWIN = T.StructType([
    T.StructField("desired", T.StringType()),
    T.StructField("reported", T.StringType()),
    T.StructField(END, T.StringType()),
])

# Strict JSON: what a default JSON object mapper accepts, no more.
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Text accepted as a number for the wind field: decimal notation with an
# optional exponent.  "NaN" is accepted beside it.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

WRITE_OPTIONS = {"ignoreNullFields": "false"}


def _sole_object(payload: Column, fields: T.StructType) -> Column:
    """The text's fields if it is exactly one JSON object, else null.

    The parser by itself ignores what follows an object.  The text is therefore
    read as the first element of an array that ends with a marked object: with
    anything before or after it, the array is malformed or has more elements.
    """
    listed = F.from_json(F.concat(F.lit("["), payload, F.lit(f',{{"{END}":"1"}}]')),
                         T.ArrayType(fields), PARSE_OPTIONS)
    # The filter binds the parsed array, so that it is parsed once.
    sole = F.filter(F.array(listed), lambda a: (
        (F.size(a) == 2) & F.get(a, F.lit(0)).isNotNull() & (F.get(a, F.lit(1))[END] == "1")))
    # A payload may have a field of that name itself.
    return F.get(F.transform(sole, lambda a: F.get(a, F.lit(0)).withField(END, F.lit(None).cast("string"))), F.lit(0))


def _flat_object(payload: Column, fields: T.StructType) -> Column:
    """The same for text whose only closing brace is its last character.

    Nothing can follow an object that ends there, so it is parsed as it is, which takes less
    time.  The parser puts malformed text into the field END.
    """
    return F.from_json(payload, fields, {**PARSE_OPTIONS, "columnNameOfCorruptRecord": END})


def parse_state(payload: Column) -> Column:
    """Parse JSON text into a struct of the four state fields as raw text.

    :func:`state_struct` and :func:`state_error` tell whether it is exactly one object.
    """
    flat = payload.startswith("{") & (F.instr(payload, "}") == F.length(payload))
    return F.when(flat, _flat_object(payload, _RAW_STATE)).otherwise(_sole_object(payload, _RAW_STATE))


def _is_object(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[END].isNull()


def _wind_text_ok(text: Column) -> Column:
    return (text.isNull() | (text == "") | text.rlike(DECIMAL_PATTERN)
            | (text == "NaN"))


def _enum_ok(text: Column, allowed: tuple[str, ...]) -> Column:
    return text.isNull() | (text == "") | text.isin(*allowed)


def _blank_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def _wind_value(text: Column) -> Column:
    return F.when(text != "", text.try_cast(T.DoubleType()))


def state_struct(parsed: Column) -> Column:
    """Typed STATE struct (timestamp, wind_speed_mph, power, type)."""
    return F.when(_is_object(parsed), F.struct(
        parsed["timestamp"].alias("timestamp"),
        _wind_value(parsed["wind_speed_mph"]).alias("wind_speed_mph"),
        _blank_to_null(parsed["power"]).alias("power"),
        _blank_to_null(parsed["type"]).alias("type"),
    ))


def state_error(payload: Column, parsed: Column) -> Column:
    """First codec failure of a payload: null_payload, malformed_json,
    bad_number or bad_enum; null when it decodes."""
    return (F.when(payload.isNull(), F.lit("null_payload"))
            .when(~_is_object(parsed), F.lit("malformed_json"))
            .when(~_wind_text_ok(parsed["wind_speed_mph"]), F.lit("bad_number"))
            .when(~(_enum_ok(parsed["power"], POWER_VALUES)
                    & _enum_ok(parsed["type"], TYPE_VALUES)), F.lit("bad_enum")))


def encode_state(state: Column) -> Column:
    """Flat JSON object of a STATE struct with nulls written out.

    A null struct encodes to a null payload.  Non-finite wind values are
    written as JSON strings (``"NaN"``), which decode back to the same value.
    """
    text = F.to_json(state, WRITE_OPTIONS)
    return F.regexp_replace(text, r'"wind_speed_mph":(NaN|-?Infinity)',
                            '"wind_speed_mph":"$1"')


def encode_twin(desired: Column, reported: Column) -> Column:
    """Nested ``{"desired": STATE, "reported": STATE}`` JSON text; a null
    slot is written as null, never as an object of nulls."""
    text = F.to_json(F.struct(desired.alias("desired"), reported.alias("reported")),
                     WRITE_OPTIONS)
    return F.regexp_replace(text, r'"wind_speed_mph":(NaN|-?Infinity)',
                            '"wind_speed_mph":"$1"')


def parse_twin(payload: Column) -> Column:
    """Parse twin JSON into its two slots as raw JSON text."""
    return _sole_object(payload, _RAW_TWIN)


def twin_is_object(parsed: Column) -> Column:
    return _is_object(parsed)


def slot_present(slot_text: Column) -> Column:
    """A slot exists unless it is null, missing or the empty string."""
    return slot_text.isNotNull() & (slot_text != "")
