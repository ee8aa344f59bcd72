"""SQL expressions that strictly parse string columns as numbers. Invalid input yields null rather than an error."""

from __future__ import annotations

# Spark's built-in casts also accept tabs and non-ASCII digits, and can be slow on very large exponents.
_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_NUMBER = r"^ *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]{1,4})? *\z"


def integer_sql(col_name: str, data_type: str) -> str:
    """Build SQL that parses ASCII digits with optional sign and outer spaces: '07' is 7; '' and '7.0' are null."""
    return f"IF(`{col_name}` RLIKE r'{_INTEGER}', try_cast(`{col_name}` AS {data_type}), NULL)"


def decimal_sql(col_name: str, data_type: str) -> str:
    """Build SQL that parses plain or scientific notation as the decimal type, rounding half away from zero."""
    return f"IF(`{col_name}` RLIKE r'{_NUMBER}', try_cast(`{col_name}` AS {data_type}), NULL)"


def whole_number_sql(col_name: str, data_type: str) -> str:
    """Build SQL that parses a whole number in any notation: '7', '7.0' and '70e-1', but not '7.5' or '1e-30'.

    Any decimal cast would round a tiny fraction away, so the digits are checked directly: either all are
    zero, or the exponent moves the decimal point past the last nonzero digit.
    """

    def extract_sql(pattern: str) -> str:
        return f"regexp_extract(`{col_name}`, '{pattern}')"

    digits = f"replace({extract_sql('([0-9.]+)')}, '.')"
    fraction = extract_sql("[.]([0-9]+)")
    exponent = f"coalesce(try_cast({extract_sql('[eE]([-+0-9]+)')} AS smallint), 0)"
    last_nonzero_pos = f"length(trim(TRAILING '0' FROM {digits}))"
    is_whole = f"{last_nonzero_pos} = 0 OR {last_nonzero_pos} <= length({digits}) - length({fraction}) + {exponent}"
    number = f"try_cast({decimal_sql(col_name, 'decimal(38,0)')} AS {data_type})"
    return (
        f"coalesce({integer_sql(col_name, data_type)}, IF({is_whole}, {number}, NULL))"
    )
