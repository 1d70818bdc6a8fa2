"""Readings of quality series and their numeric summaries, taken from Arrow batches of per-minute rows.

The readings of a row come as one text with the length of each. The distinct ones of a batch are parsed once for all
keys, and the rows of each series, which lie side by side, are reduced with numpy. So a reading costs a few array
operations instead of a row of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callscope.functions import readings as R

SPACE = " \t\n\x0b\f\r"
NUMBER = re.compile(R._PERCENT_NUMBER[1:-1], re.ASCII)
WHOLE = re.compile(R._WHOLE_NUMBER[1:-1], re.ASCII)
UNKNOWN = np.iinfo(np.int64)
#: Columns with all readings of a row as one text, and the bytes of each reading (null for none).
TEXTS, LENGTHS = "_texts", "_lengths"
#: Rows that are reduced at once, at least, while there are more.
ROWS_AT_ONCE = 40_000


@lru_cache(1 << 16)
def parse_reading(raw: str, lenient: bool = False) -> tuple[float, int | None, str | None] | None:
    """Value, exact value in millionths (null beyond 14 digits before the point) and unit; null if invalid.

    The rules are those of :func:`callscope.functions.readings.reading_parts`.
    """
    text = raw.strip(SPACE)
    if text.endswith("%"):
        number, unit, pattern = text[:-1], "%", NUMBER
    else:
        number, unit, *_ = *re.split(r"\s+", text, maxsplit=2, flags=re.ASCII), None
        pattern = NUMBER if lenient else WHOLE
    if not pattern.fullmatch(number):
        return None
    exact = int(Decimal(number).scaleb(6).to_integral_value(ROUND_HALF_UP)) if len(number) < 28 else None
    return float(number), exact if exact is not None and abs(exact) < 10**20 else None, unit


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The place of each value among the distinct ones (-1 for null), and these."""
    encoded = column.dictionary_encode()
    return encoded.indices.fill_null(-1).to_numpy(zero_copy_only=False), encoded.dictionary


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys starts."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _whole_series(batches: Iterator[pa.RecordBatch], series: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows in larger batches that end with a series; the last series of a batch waits for the next one."""
    waiting, count = [], 0
    for batch in filter(len, batches):
        waiting.append(batch)
        count += len(batch)
        if count >= ROWS_AT_ONCE:
            rows = pa.concat_batches(waiting)
            last = int(_starts(*(_codes(rows.column(c))[0] for c in series))[-1])
            if last:
                yield rows.slice(0, last)
            waiting, count = [rows.slice(last)], 0
    if waiting:
        yield pa.concat_batches(waiting)


def _texts(rows: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
    """The code of each row's reading (-1 for null), a line per metric key, and the distinct readings."""
    joined, lengths = rows.column(TEXTS).cast(pa.string()), rows.column(LENGTHS).flatten()
    _, offsets, data = joined.buffers()
    start = np.frombuffer(offsets, np.int32)[joined.offset]
    ends = start + np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int32)
    cells = pa.StringArray.from_buffers(len(lengths), pa.py_buffer(np.insert(ends, 0, start)), data or pa.py_buffer(b""))
    codes, texts = _codes(cells)
    codes = np.where(lengths.is_null().to_numpy(zero_copy_only=False), np.int32(-1), codes)
    return np.ascontiguousarray(codes.reshape(len(rows), -1).T), texts


def _minutes(rows: pa.RecordBatch, series: list[str], reported: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where each series starts, the series of each row, its minute, and the first reported minute of each series."""
    starts = _starts(*(_codes(rows.column(c))[0] for c in series))
    own = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(rows)))
    minute = rows.column("minute_no").cast(pa.int64()).fill_null(UNKNOWN.max).to_numpy()
    return starts, own, minute, np.minimum.reduceat(np.where(reported, minute, UNKNOWN.max), starts)


def _admitted(at: np.ndarray, own: np.ndarray, minute: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each series, whether a key that it reported in the rows ``at`` was there in its first minute."""
    found = np.zeros(len(first), bool)
    found[own[at[(minute[at] == first[own[at]]) & (minute[at] < UNKNOWN.max)]]] = True
    return found


def _known(values: np.ndarray, unknown: int, kind: pa.DataType) -> pa.Array:
    return pa.array(values, mask=values == unknown).cast(kind)


def _sums(exact: np.ndarray, group: np.ndarray, missing: np.ndarray) -> pa.Array:
    """Exact sums of millionths per group, as the nearest doubles."""
    sums = np.add.reduceat(exact, group)
    if exact.dtype == object:
        return pa.array([None if m else float(Decimal(int(s)).scaleb(-6)) for s, m in zip(sums, missing)], pa.float64())
    return pa.array(sums / 1e6, mask=missing)


def _summarize(
    rows: pa.RecordBatch, series: list[str], rules: dict, lenient: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Summary rows of one batch of whole series; see :func:`summaries`."""
    columns, texts = _texts(rows)
    starts, own, minute, first = _minutes(rows, series, (columns >= 0).any(axis=0))
    meeting = rows.column("meeting_id").fill_null(UNKNOWN.min).to_numpy()
    parsed = [parse_reading(t, lenient) if t else None for t in texts.to_pylist()]
    filled = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
    valid = np.array([p is not None for p in parsed], bool)
    value = np.array([p[0] if p else np.nan for p in parsed], float)
    summable = np.array([p is not None and p[1] is not None for p in parsed], bool)
    exact = [p[1] if s else 0 for p, s in zip(parsed, summable)]
    # Sums below 2**53 millionths are exact as doubles too.
    small = max(map(abs, exact), default=0) < 2**53 // len(rows)
    exact = np.array(exact, np.int64 if small else object)
    units = pa.array([p[2] if p else None for p in parsed], pa.string())
    unit = units.dictionary_encode().indices.fill_null(-1).to_numpy()
    for code, (key, bounds) in zip(columns, rules.items()):
        at = np.flatnonzero(code >= 0)
        if not len(at):
            continue
        named = "resolution" in key
        if named:
            admitted = _admitted(at, own, minute, first)
            at = at[np.lexsort((code[at], own[at]))]
        of = code[at]
        group = _starts(own[at], of) if named else _starts(own[at])
        last = np.append(group[1:], len(at)) - 1
        used = np.zeros(len(texts), bool)
        used[of] = True

        def total(flags: np.ndarray) -> np.ndarray:
            """How many readings of each group have a flag, which is given per distinct reading."""
            if not flags[used].any():
                return np.zeros(len(group), np.int64)
            return np.diff(np.cumsum(flags[of], dtype=np.int64)[last], prepend=0)

        n_valid, n_invalid = total(valid), total(filled & ~valid)
        opening = np.full(len(group), np.argmax(used & valid))
        if len(np.unique(unit[used & valid])) > 1:
            # The first valid reading of a series is that of its earliest minute.
            ok = valid[of]
            when = np.where(ok, minute[at], UNKNOWN.max)
            earliest = np.repeat(np.minimum.reduceat(when, group), np.diff(group, append=len(at)))
            opening = of[np.minimum.reduceat(np.where(ok & (when == earliest), np.arange(len(at)), len(at) - 1), group)]
        series_of = own[at][group]
        lead = pa.array(starts[series_of])
        number, earliest_minute = value[of], np.minimum.reduceat(minute[at], group)
        found = {c: rows.column(c).take(lead) for c in schema.names if c in rows.schema.names and c != "meeting_id"} | {
            "metric_key": pa.repeat(key, len(group)),
            "resolution": texts.take(pa.array(of[group])) if named else pa.nulls(len(group), pa.string()),
            "meeting_id": _known(np.maximum.reduceat(meeting[at], group), UNKNOWN.min, pa.int64()),
            "first_minute": _known(earliest_minute, UNKNOWN.max, pa.int32()),
            "n": n_valid + n_invalid,
            "n_valid": n_valid,
            "n_invalid": n_invalid,
            "vmin": pa.array(np.fmin.reduceat(number, group), mask=n_valid == 0),
            "vmax": pa.array(np.fmax.reduceat(number, group), mask=n_valid == 0),
            "vsum": _sums(exact[of], group, total(summable) == 0),
            "unit": units.take(pa.array(opening, mask=n_valid == 0)),
            "admitted": admitted[series_of] if named
            else (earliest_minute == first[series_of]) & (earliest_minute < UNKNOWN.max),
        }
        for name, (low, high) in bounds.items():
            broken = (value < (-np.inf if low is None else low)) | (value > (np.inf if high is None else high))
            found[f"bad_{name}"] = total(valid & broken)
        columns_out = [c if isinstance(c, pa.Array) else pa.array(c) for c in map(found.get, schema.names)]
        yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns_out, schema)], schema=schema)


def summaries(series: list[str], rules: dict, lenient: bool, schema: pa.Schema):
    """Summarizes batches of per-minute rows in the order of ``series``.

    ``rules`` has the bounds of every rule set, by name, for each metric key, in the order of the fields.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_series(batches, series):
            yield from _summarize(rows, series, rules, lenient, schema)

    return run


def readings(series: list[str], keys: list[str], wanted: set[str], usable: bool, schema: pa.Schema):
    """Takes a row per reading of the ``wanted`` keys from batches of per-minute rows in the order of ``series``.

    ``keys`` are all metric keys in the order of the fields. With ``usable``, blank readings and keys that a
    series did not report in its first minute are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_series(batches, series):
            columns, texts = _texts(rows)
            filled = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
            _, own, minute, first = _minutes(rows, series, (columns >= 0).any(axis=0))
            for code, key in zip(columns, keys):
                at = np.flatnonzero(code >= 0) if key in wanted else ()
                if usable and len(at):
                    at = at[_admitted(at, own, minute, first)[own[at]] & filled[code[at]]]
                if len(at):
                    found = {"metric_key": pa.repeat(key, len(at)), "raw": texts.take(pa.array(code[at]))}
                    kept = [found[f.name] if f.name in found else rows.column(f.name).take(pa.array(at)) for f in schema]
                    yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(kept, schema)], schema=schema)

    return run


def gathered(series: list[str], keys: list[str], schema: pa.Schema):
    """Gathers the readings of each series and admitted key in minute order, without blank ones, as ``readings``.

    It takes batches of per-minute rows in the order of ``series``; ``keys`` are all metric keys in the order
    of the fields.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_series(batches, series):
            columns, texts = _texts(rows)
            filled = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
            reported = (columns >= 0).any(axis=0)
            starts, own, minute, first = _minutes(rows, series, reported)
            meeting = np.where(reported, rows.column("meeting_id").fill_null(UNKNOWN.min).to_numpy(), UNKNOWN.min)
            meeting = np.maximum.reduceat(meeting, starts)
            for code, key in zip(columns, keys):
                at = np.flatnonzero(code >= 0)
                at = at[_admitted(at, own, minute, first)[own[at]]]
                if not len(at):
                    continue
                at = at[np.lexsort((minute[at], own[at]))]
                group, kept = _starts(own[at]), filled[code[at]]
                series_of = own[at][group]
                ends = np.cumsum(np.add.reduceat(kept, group, dtype=np.int32), dtype=np.int32)
                found = {
                    "metric_key": pa.repeat(key, len(group)),
                    "meeting_id": _known(meeting[series_of], UNKNOWN.min, pa.int64()),
                    "readings": pa.ListArray.from_arrays(np.insert(ends, 0, 0), texts.take(pa.array(code[at][kept]))),
                }
                lead = pa.array(starts[series_of])
                out = [found[f.name] if f.name in found else rows.column(f.name).take(lead) for f in schema]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(out, schema)], schema=schema)

    return run
