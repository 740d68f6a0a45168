"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime
import glob
import json
import math
import os

import numpy as np
import pandas as pd


def _norm_value(v):
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list) and v and isinstance(v[0], tuple):
        return tuple(sorted(v))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    """Rows of a pandas frame as a sorted list of tuples with comparable values."""
    clean = pdf.astype(object).where(pd.notnull(pdf), None)
    return sorted((tuple(_norm_value(x) for x in r) for r in clean.values.tolist()), key=repr)


def collect(df) -> list[tuple]:
    return sorted((tuple(_norm_value(x) for x in r) for r in df.collect()), key=repr)


def avro_writer_schema(folder: str) -> dict:
    """The writer schema stored in the header of the first Avro file under ``folder``."""
    path = sorted(glob.glob(os.path.join(folder, "**", "*.avro"), recursive=True))[0]
    with open(path, "rb") as fh:
        head = fh.read(1 << 16)
    assert head[:4] == b"Obj\x01"
    text = head[head.index(b'{"type"'):].decode("latin-1")
    schema, _ = json.JSONDecoder().raw_decode(text)
    return schema
