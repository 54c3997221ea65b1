"""Column digests and reversible protection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def md5_upper(c: Column) -> Column:
    """MD5 of the UTF-8 bytes as 32 upper-case hex digits; NULL stays NULL."""
    return F.upper(F.md5(c))


def fingerprint(frame: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add ``out`` columns holding the MD5 fingerprint of each ``source`` column."""
    return frame.withColumns({out: md5_upper(F.col(src)) for out, src in columns.items()})


def protect(c: Column, key: Column) -> Column:
    """Encrypt text with AES-GCM (a fresh random IV per value) as one-line Base64."""
    return F.regexp_replace(F.base64(F.aes_encrypt(c, key, F.lit("GCM"))), r"[\r\n]", "")


def unprotect(c: Column, key: Column) -> Column:
    """Invert :func:`protect`."""
    return F.aes_decrypt(F.unbase64(c), key, F.lit("GCM")).cast("string")
