"""Fitted models and scores kept in files, and used again for as long as they are valid.

An entry is found by a digest of everything it depends on: the training rows, in any order,
and the settings. A changed row or setting leads to another entry, so nothing goes stale and
nothing is overwritten.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urnestat.ml.models import Classifier
from urnestat.ml.models import settings as model_settings

log = logging.getLogger(__name__)


def rows_digest(rows: DataFrame) -> str:
    """A digest of the rows and column names that doesn't depend on the rows' order. Each row
    counts as often as it occurs."""
    columns = sorted(rows.columns)
    # A hash skips nulls, so each value comes with whether it is one.
    values = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2)]
    return hashlib.sha256(json.dumps([columns, *map(str, rows.agg(F.count("*"), *sums).first())]).encode()).hexdigest()


class ModelStore:
    """Models and scores under one folder that every executor can reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _entry(self, kind: str, name: str, *depends: object) -> str:
        key = hashlib.sha256(json.dumps([name, model_settings(name), *depends]).encode()).hexdigest()
        return f"{self.path}/{kind}/{name}-{key[:32]}"

    def _latest(self, entry: str) -> str | None:
        """The folder of a complete entry. Each attempt has a folder of its own, so that one
        that broke off is never in the way."""
        try:
            row = self.spark.read.text(f"{entry}/done").first()
            return row[0] if row else None
        except AnalysisException:
            return None

    def _done(self, entry: str, value: str) -> None:
        self.spark.createDataFrame([(value,)], "value string").coalesce(1).write.mode("append").text(f"{entry}/done")

    def model(self, name: str, digest: str, features: list[str], fit: Callable[[], Classifier]) -> tuple[Classifier, bool]:
        """The saved model for the training rows of this digest, or a new one from ``fit``,
        saved and loaded again; and whether it was there."""
        entry = self._entry("models", name, digest, features)
        found = self._latest(entry)
        if not found:
            folder = f"{entry}/{uuid.uuid4().hex[:12]}"
            fit().save(folder, self.spark)
            self._done(entry, folder)
        return Classifier.load(found or folder, self.spark), bool(found)

    def value(self, name: str, depends: list[object], compute: Callable[[], float | None]) -> float | None:
        """A number that is computed once for each ``depends``."""
        entry = self._entry("values", name, depends)
        found = self._latest(entry)
        if found is None:
            found = json.dumps(compute())
            self._done(entry, found)
        return json.loads(found)
