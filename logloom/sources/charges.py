"""The hospital charge table: its 57 columns, the headerless CSV extract and change envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.rows import with_computed

# The charge table's columns in table (and CSV) order; every value is text.
CHARGE_COLUMNS = [
    "patient_id", "admiss_times", "ledger_sn", "detail_sn", "occ_time", "confirm_time",
    "happen_date", "charge_code", "bill_item_code", "audit_code", "orig_price", "charge_price",
    "charge_amount", "charge_group", "apply_opera", "confirm_opera", "charge_status", "infant_flag",
    "self_flag", "separate_flag", "suprice_flag", "drug_flag", "emergency_flag", "ope_flag",
    "apply_status", "pay_self", "serial", "ward_sn", "dept_sn", "order_no", "exec_unit", "group_no",
    "page_no", "page_type", "report_date", "adt_dept_no", "back_flag", "orig_dept", "orig_ward",
    "cash_date", "account_date", "doctor_code", "samp_barcode", "occ_page_no", "fit_flag",
    "samp_type", "samp_id", "charge_fee", "parent_detail_sn", "parent_page_no", "exec_opid",
    "exec_time", "exec_status", "apply_doctor", "flag", "buy_price", "dt",
]
KEY = "detail_sn"
ROW_SCHEMA = "struct<" + ", ".join(f"`{c}`: string" for c in CHARGE_COLUMNS) + ">"
SOURCE_FIELDS = ["version", "connector", "name", "ts_ms", "change_lsn", "commit_lsn", "snapshot"]
ENVELOPE_SCHEMA = (f"before {ROW_SCHEMA}, after {ROW_SCHEMA}, "
                   "source struct<" + ", ".join(f"`{c}`: string" for c in SOURCE_FIELDS) + ">, "
                   "op string, ts_ms string")

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?[0-9][0-9.eE+-]*+"
# A number after a key. All strings before it are passed over whole, so nothing inside them matches.
_NUMBER_FIELD = (rf'\G([^"]*+(?:{_STRING}(?!\s*+:\s*+{_NUMBER})[^"]*+)*+{_STRING}\s*+:\s*+)({_NUMBER})')

CHARGE_TABLE_SCHEMA = ", ".join(f"`{c}` string" for c in CHARGE_COLUMNS)

# One CSV field after the comma that precedes it: a quoted field (doubled quotes inside) that ends at
# a comma or the end, or else anything up to the next comma.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'


def parse_csv_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-blank lines with their CSV ``fields``: comma separated, double quotes optional.

    Every field is kept, trailing empty ones included; quotes around a field are removed and an
    empty field becomes NULL. A comma is put in front of the line so that every field, the first
    included, is matched right after a comma.
    """
    nonblank = lines.where(F.col(line_col).isNotNull() & ~F.col(line_col).rlike(r"\A\s*\z"))
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col(line_col)), F.lit(_CSV_FIELD), 1)
    return with_computed(nonblank, fields=F.transform(raw, _clean_field))


def _clean_field(f: Column) -> Column:
    """Remove the quotes around a field (a doubled quote inside stands for one); empty is NULL."""
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(f)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def fields_to_row(fields: Column) -> list[Column]:
    """The 57 charge columns from a parsed field array, by position."""
    return [F.get(fields, i).alias(c) for i, c in enumerate(CHARGE_COLUMNS)]


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Parse message values into change envelopes with a declared schema.

    Adds ``env`` (NULL when the value is not exactly one JSON object) next to the message columns.
    Every row field is read as text. Numbers are put in quotes first, as the JSON reader would write
    them anew: 12.50 as 12.5, and a long one with an exponent.
    """
    quoted = F.regexp_replace("value", _NUMBER_FIELD, '$1"$2"')
    # As the only element of an array, an object with more text after it does not parse.
    parsed = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), f"array<struct<{ENVELOPE_SCHEMA}>>")
    decoded = with_computed(messages, _env=parsed)
    return decoded.withColumn("env", F.when(F.size("_env") == 1, F.get("_env", 0))).drop("_env")
