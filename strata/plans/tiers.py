"""Bronze, silver and gold namespaces, one catalog database per tier."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from strata.session import run_token, safe_identifier


@dataclass(frozen=True)
class Tiers:
    bronze: str
    silver: str
    gold: str
    root: str

    @classmethod
    def create(cls, spark: SparkSession, root: str, names: tuple = ("bronze", "silver", "gold"),
               unique: bool = True) -> "Tiers":
        """Create (if missing) one database per tier with its files under ``root``.

        With ``unique`` the names get a run token, so repeated or concurrent
        runs in one session never share tables.
        """
        token = run_token() if unique else ""
        dbs = []
        for name in names:
            db = safe_identifier(f"{name}_{token}" if token else name)
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/{db}.db'")
            dbs.append(db)
        return cls(dbs[0], dbs[1], dbs[2], root)
