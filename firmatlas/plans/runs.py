"""Restartable jobs: a named run checkpoints its steps and skips the completed ones on restart."""

import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from firmatlas.errors import WarehouseError
from firmatlas.sources.scratch import pin
from firmatlas.sources.tables import MetricColumns, Table, Validator, WriteResult
from firmatlas.sources.warehouse import Warehouse

log = logging.getLogger("firmatlas")

Value = TypeVar("Value")


@dataclass(frozen=True)
class Outcome:
    """A job's output: the ``rows`` of its main table, metrics in ``report`` and optional ``details``."""

    rows: DataFrame
    report: dict[str, Any]
    details: DataFrame | None = None


class Run:
    """One execution of a job against a warehouse.

    Rerunning the job with the same run name resumes after the last completed step. Steps are passed as callables,
    so no query plan is built for a completed step.
    """

    def __init__(
        self, warehouse: Warehouse, name: str | None = None, at: datetime | None = None
    ):
        if name is not None and not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
            raise ValueError(
                f"a run's name is made of letters, digits, '_' and '-', unlike {name!r}"
            )
        self.warehouse = warehouse
        self.name = name or uuid.uuid4().hex[:12]
        self.folder = warehouse.folder / "runs" / self.name
        self._at = at or datetime.now(UTC)

    @classmethod
    def trial(
        cls,
        spark: SparkSession,
        seed_dir: str | None = None,
        at: datetime | None = None,
    ) -> "Run":
        """Create a run against a new trial warehouse."""
        return cls(Warehouse.trial(spark, seed_dir), at=at)

    @cached_property
    def time(self) -> datetime:
        """The timestamp written to changed rows. A restart reuses the first attempt's timestamp."""
        return datetime.fromisoformat(self.remember("time", self._at.isoformat))

    def label(self, step: str) -> str:
        """Return the label that identifies this run's write for the step."""
        return f"{self.name}.{step}"

    def recall(self, step: str) -> Any:
        """Return the step's checkpointed value, or None if there is none."""
        checkpoint_file = self.folder / f"{step}.json"
        return checkpoint_file.read_json() if checkpoint_file.exists() else None

    def remember(self, step: str, compute: Callable[[], Value]) -> Value:
        """Compute and checkpoint a small JSON value, or return the one saved by an earlier attempt."""
        value = self.recall(step)
        if value is None:
            value = compute()
            (self.folder / f"{step}.json").write_json(value)
        return value

    def save(
        self,
        step: str,
        build: Callable[[], DataFrame],
        metrics: MetricColumns | None = None,
    ) -> WriteResult:
        """Write an intermediate table that is private to this run."""
        return self.publish(Table(self.folder / step), step, build, metrics)

    def publish(
        self,
        table: Table,
        step: str,
        build: Callable[[], DataFrame],
        metrics: MetricColumns | None = None,
    ) -> WriteResult:
        """Overwrite a table, unless this run has already completed the step."""
        return table.find(self.label(step)) or table.publish(
            build(), self.label(step), metrics
        )

    def amend(self, table: Table, step: str, rows: DataFrame) -> WriteResult:
        """Upsert materialized rows into a table, unless this run has already completed the step."""
        return table.find(self.label(step)) or table.amend(rows, self.label(step))

    def registry_before(self, step: str) -> DataFrame:
        """Read the registry snapshot that the step will replace. Every attempt reads the same version."""
        return self.warehouse.registry.read(as_of=self._base_version(step))

    def update_registry(
        self,
        step: str,
        build_registry: Callable[[], DataFrame],
        changed_df: DataFrame | None = None,
        verify: Validator | None = None,
    ) -> DataFrame:
        """Publish the full registry that ``build_registry`` derives from ``registry_before``, and read it back.

        If ``changed_df`` lists the inserted, updated or deleted ids, only the files containing them are rewritten.
        """
        registry = self.warehouse.registry

        def write(label: str, validator: Validator) -> WriteResult:
            if changed_df is None or not registry.version_number():
                return registry.publish(build_registry(), label, verify=validator)
            changed_ids_df = pin(changed_df.select("id"))
            return registry.amend(
                pin(build_registry().join(changed_ids_df, "id", "semi")),
                label,
                verify=validator,
                removed=changed_ids_df,
            )

        return registry.read(
            as_of=self.write_registry(step, write, verify).version.number
        )

    def write_registry(
        self,
        step: str,
        write: Callable[[str, Validator], WriteResult],
        verify: Validator | None = None,
    ) -> WriteResult:
        """Call ``write`` with the step's label and a pre-publish validator, unless the step is already complete."""

        def validate(written_df: DataFrame) -> None:
            if verify:
                verify(written_df)
            self._base_version(step)

        return self.warehouse.registry.find(self.label(step)) or write(
            self.label(step), validate
        )

    def finish(
        self, job: str, rows: DataFrame, details: DataFrame | None = None, **report: Any
    ) -> Outcome:
        """Log a job's report and return its result."""
        log.info("%s, run %s: %s", job, self.name, report)
        return Outcome(rows, report, details)

    def _base_version(self, step: str) -> int:
        """Return the step's base registry version. Raise if continuing would overwrite another run's changes."""
        registry = self.warehouse.registry
        base_version = self.remember(f"registry-before-{step}", registry.version_number)
        if registry.version_number() != base_version and not registry.find(
            self.label(step)
        ):
            raise WarehouseError(
                f"the registry has changed since run {self.name} read it; start a new run"
            )
        return base_version
