"""Small made-up marketplace tables for unit tests; every id and value here is invented for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import RAW_SCHEMAS


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SCHEMAS[name])


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


def money(v: str) -> Decimal:
    return Decimal(v)


def order(oid, cid, purchase, status="delivered", approved=None, carrier=None, delivered=None, estimate=None):
    return (oid, cid, status, ts(purchase), ts(approved) if approved else None, ts(carrier) if carrier else None,
            ts(delivered) if delivered else None, ts(estimate) if estimate else ts(purchase))


def item(oid, n, pid="p1", sid="s1", price="10.00", freight="1.00"):
    return (oid, n, pid, sid, None, money(price), money(freight) if freight is not None else None)


def customer(cid, person, state="SP", city="city", zip_="01000"):
    return (cid, person, zip_, city, state)
