"""Brute-force Python reference implementations for checking the library's results."""

import csv
import io
import math
import re
import zipfile
from datetime import datetime

import numpy as np

from foreglass.plans.shared_sql import SERIES_CTE
from tests.support import query_sql


def parse_csv(text: str | None) -> list[list[str]]:
    lines = io.StringIO((text or "").removeprefix("\ufeff"), newline="")
    return [row for row in csv.reader(lines) if row]


def number(cell: str) -> float | None:
    if re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell, re.ASCII
    ) and math.isfinite(float(cell)):
        return float(cell)
    return None


def parse_record_time(header: list[str], record: list[str]) -> datetime | None:
    try:
        timestamp = datetime.strptime(record[0], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return (
        timestamp
        if len(record) == len(header) and str(timestamp) == record[0]
        else None
    )


def read_archive_members(archive: bytes | None) -> list[tuple[str, bytes]] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(archive)) as zip_file:
            return [
                (member.filename, zip_file.read(member))
                for member in zip_file.infolist()
            ]
    except Exception:
        return None


def parse_sheets(members: list[tuple[str, bytes]]) -> list[list[list[str]]]:
    tables = [
        parse_csv(content.decode(errors="replace"))
        for name, content in members
        if name.endswith(".csv")
    ]
    return [table for table in tables if table]


def build_expected_history(archives: list[dict]) -> list[tuple]:
    """Build the paired temperature and humidity history from the latest readable archive per feed and measure."""
    readable = [
        a
        for a in sorted(archives, key=lambda a: a["archive_id"])
        if read_archive_members(a["zip_bytes"]) is not None
    ]
    latest_archives = {
        (a["feed_id"], a["measure"]): a
        for a in readable
        if a["measure"] in ("temperature", "humidity")
    }
    paired = {}
    for archive in sorted(latest_archives.values(), key=lambda a: a["archive_id"]):
        for header, *records in parse_sheets(
            read_archive_members(archive["zip_bytes"])
        ):
            for record in records:
                if timestamp := parse_record_time(header, record):
                    for city, cell in zip(header[1:], record[1:]):
                        paired.setdefault((city, timestamp), {})[archive["measure"]] = (
                            number(cell)
                        )
    return [
        (*key, values.get("temperature"), values.get("humidity"))
        for key, values in paired.items()
    ]


def load_series(data_dir: str) -> dict[tuple[str, str], np.ndarray]:
    sql = f"WITH {SERIES_CTE} SELECT city, measure, list(val ORDER BY seq) AS history FROM series GROUP BY ALL"
    return {
        (r["city"], r["measure"]): np.array(r["history"])
        for r in query_sql(sql, data_dir).to_pylist()
    }


def dickey_fuller(values: np.ndarray) -> float | None:
    diffs = np.diff(values)
    lags = max(k for k in range(200) if k**3 <= len(diffs))
    indices = range(lags, len(diffs))
    design = np.array([[values[t], 1, t, *diffs[t - lags : t]] for t in indices])
    if np.linalg.matrix_rank(design) < design.shape[1]:
        return None
    coefficients, (sse,), *_ = np.linalg.lstsq(design, diffs[lags:])
    variance = (
        sse / (len(design) - design.shape[1]) * np.linalg.inv(design.T @ design)[0, 0]
    )
    return float(coefficients[0] / math.sqrt(variance))


def differences_needed(values: np.ndarray) -> int:
    return next(
        (d for d in (0, 1) if (dickey_fuller(np.diff(values, d)) or -math.inf) < -3.41),
        2,
    )


def errors(
    values, d: int, intercept: float, ar: list, ma: list, start_index: int = 3
) -> np.ndarray:
    """Return one-step residuals of the differenced series from ``start_index``, treating earlier ones as zero."""
    w = np.diff(values, d).tolist()
    e = [0.0] * len(ma)
    for t in range(start_index, len(w)):
        arma_terms = sum(a * w[t - i] for i, a in enumerate(ar, 1)) + sum(
            m * e[-j] for j, m in enumerate(ma, 1)
        )
        e.append(w[t] - intercept - arma_terms)
    return np.array(e[len(ma) :])


def forecast(
    values, d: int, intercept: float, ar: list, ma: list, periods: int
) -> np.ndarray:
    w = np.diff(values, d).tolist()
    e = errors(values, d, intercept, ar, ma).tolist()
    for _ in range(periods):
        w.append(
            intercept
            + np.dot(ar, w[: -len(ar) - 1 : -1])
            + np.dot(ma, e[: -len(ma) - 1 : -1])
        )
        e.append(0.0)
    predictions = np.array(w[-periods:])
    for order in reversed(range(d)):
        predictions = np.diff(values, order)[-1] + np.cumsum(predictions)
    return predictions


def best_first_order_sse(values, d: int, bound: float, start_index: int = 3) -> float:
    w = np.diff(values, d)
    x = w[start_index - 1 : -1] - w[start_index - 1 : -1].mean()
    y = w[start_index:] - w[start_index:].mean()
    slope = np.clip(x @ y / (x @ x), -bound, bound) if x @ x else 0.0
    return float(((y - slope * x) ** 2).sum())


def is_stationary_and_invertible(ar: list, ma: list) -> bool:
    return all(
        abs(root) < 1
        for root in [*np.roots([1, *(-a for a in ar)]), *np.roots([1, *ma])]
    )


def simulate_arma(n: int, ar=(), ma=(), seed: int = 0) -> np.ndarray:
    shocks = np.random.default_rng(seed).normal(size=n + 100)
    values = np.zeros(n + 100)
    for t in range(3, n + 100):
        ar_terms = sum(a * values[t - i] for i, a in enumerate(ar, 1))
        values[t] = (
            ar_terms + shocks[t] + sum(m * shocks[t - j] for j, m in enumerate(ma, 1))
        )
    return values[100:]


def auc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))
