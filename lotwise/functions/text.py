"""Column expressions for the messy text fields of classified ads.

Everything here builds JVM-side expressions, so it stays inside whole-stage
code generation. Parsers never raise: text that does not parse gives null
or the documented default, which matters because ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that a pandas CSV read treats as missing; a whole, case-sensitive
# match turns the value into null.
NA_TOKENS = [
    "", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
]

# Decimal number text such as "24500", "-1.0", ".5" or "1e5", with spaces around.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Integer text with an optional sign.
_INTEGER = r"^\s*[+-]?\d+\s*$"
# Named and the most common numeric HTML entities, in decoding order; &amp; is
# decoded last so that "&amp;lt;" stays "&lt;".
_ENTITIES = [
    ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
    ("&#x27;", "'"), ("&apos;", "'"), ("&nbsp;", " "), ("&amp;", "&"),
]


def sql_string(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_tokens_expr(name: str, tokens: list[str] | None = None) -> Column:
    """Column ``name`` with the missing-value tokens turned into null.

    Built as one SQL expression: a single round trip to the JVM however
    many tokens there are.
    """
    toks = NA_TOKENS if tokens is None else tokens
    quoted = f"`{name}`"
    listed = ", ".join(sql_string(t) for t in toks)
    return F.expr(f"CASE WHEN CAST({quoted} AS STRING) IN ({listed}) THEN CAST(NULL AS STRING) "
                  f"ELSE CAST({quoted} AS STRING) END")


def strip(col: Column) -> Column:
    """Trim leading and trailing whitespace of any kind, tabs included."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def number_or_null(col: Column) -> Column:
    """Parse decimal text as double; text that is not a number gives null."""
    return F.when(col.rlike(_NUMBER), F.trim(col).try_cast("double"))


def number_or_zero(col: Column) -> Column:
    """Parse decimal text as double; null stays null, other bad text gives 0."""
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(number_or_null(col), F.lit(0.0)))


def money(col: Column, zero_if_bad: bool = True) -> Column:
    """Decimal text rounded to cents as DECIMAL(15,2); bad or null gives 0."""
    exact = F.when(col.rlike(_NUMBER), F.trim(col).try_cast("decimal(38,10)"))
    rounded = F.round(exact, 2).try_cast("decimal(15,2)")
    return F.coalesce(rounded, F.lit(0).cast("decimal(15,2)")) if zero_if_bad else rounded


def digits_only_long(col: Column) -> Column:
    """Keep the ASCII digits of the text and read them as a number, else null."""
    digits = F.regexp_replace(col, r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def strict_int_or_zero(col: Column) -> Column:
    """Drop commas, then read a signed base-10 integer; any failure gives 0."""
    cleaned = F.regexp_replace(col, ",", "")
    parsed = F.when(cleaned.rlike(_INTEGER), F.trim(cleaned).try_cast("bigint"))
    return F.coalesce(parsed, F.lit(0).cast("bigint"))


def iso_date(col: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text as a date; anything else gives null."""
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(col, "yyyy-MM-dd"))


def decode_entities(col: Column) -> Column:
    """Decode the HTML entities that occur in listing markup."""
    out = col
    for entity, char in _ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def tag_text(col: Column) -> Column:
    """Text content of a markup fragment: tags removed, entities decoded, trimmed."""
    return strip(decode_entities(F.regexp_replace(col, r"<[^>]*>", "")))


def upper_or_unknown(col: Column, placeholder: str = "UNKNOWN") -> Column:
    """Trim and upper-case a label; null or empty becomes the placeholder."""
    text = col.cast("string")
    # Few labels have white space at an end, which is far cheaper to see than to remove.
    bare = F.substring(text, 1, 1).between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    cleaned = F.upper(F.when(bare, text).otherwise(strip(text)))
    return F.when(col.isNull() | (cleaned == ""), F.lit(placeholder)).otherwise(cleaned)

