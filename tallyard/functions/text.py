"""Normalization of manually entered ids and labels."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters. Non-ASCII letters are unchanged."""
    return translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)
