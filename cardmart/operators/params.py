"""Checking of user-supplied lookup parameters; bad values raise ``ValueError``."""

from __future__ import annotations

import datetime as dt
import re

_INT32_MAX = 2**31 - 1


def check_zip(zip_code: str) -> str:
    if not isinstance(zip_code, str) or not re.fullmatch(r"[0-9]{5}", zip_code, re.ASCII):
        raise ValueError(f"zip must be five ASCII digits, got {zip_code!r}")
    return zip_code


def check_year_month(year, month) -> str:
    """Return 'yyyyMM' for a four-digit year and a month from 1 to 12."""
    y = str(year)
    if not re.fullmatch(r"[0-9]{4}", y, re.ASCII):
        raise ValueError(f"year must be four digits, got {year!r}")
    m_text = str(month).strip()
    if not re.fullmatch(r"[+-]?[0-9]+", m_text, re.ASCII) or not 1 <= int(m_text) <= 12:
        raise ValueError(f"month must be 1 to 12, got {month!r}")
    return f"{y}{int(m_text):02d}"


def month_bounds(year, month) -> tuple[str, str]:
    """Text bounds 'yyyyMM01' and 'yyyyMM31' of a month's day keys."""
    ym = check_year_month(year, month)
    return f"{ym}01", f"{ym}31"


def check_date_key(value) -> str:
    """A date bound as 'yyyyMMdd': eight ASCII digits, yyyy-MM-dd, or a date object."""
    if isinstance(value, dt.date):
        return value.strftime("%Y%m%d")
    text = str(value)
    if re.fullmatch(r"[0-9]{8}", text, re.ASCII):
        return text
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text, re.ASCII):
        return text.replace("-", "")
    raise ValueError(f"date must be yyyyMMdd or yyyy-MM-dd, got {value!r}")


def parse_ssn(value: str | None) -> int | None:
    """An SSN typed as text: NULL, or an integer that fits 32 bits."""
    if value is None:
        return None
    text = str(value).strip()
    if not re.fullmatch(r"[+-]?[0-9]+", text, re.ASCII) or \
            not -_INT32_MAX - 1 <= int(text) <= _INT32_MAX:
        raise ValueError(f"SSN must be a 32-bit integer, got {value!r}")
    return int(text)
