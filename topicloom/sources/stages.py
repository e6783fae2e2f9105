"""Resumable multi-stage jobs that persist one table per stage."""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from topicloom.sources.folders import Folder
from topicloom.sources.output import Output, logger
from topicloom.sources.tables import read_tables


class UnfinishedStage(RuntimeError):
    """Raised when a table is required but the stage that writes it has not completed."""


class StageRefused(RuntimeError):
    """Raised when a stage's result fails validation, before its table is overwritten."""


@dataclass(frozen=True)
class Stage:
    """A job stage that produces one table.

    ``run`` saves the table ``name``, along with any reports and exports, and returns it. It receives the previous
    stage's table, if any, followed by the tables named in ``inputs``. ``parameters`` holds any other values that
    affect the result and must be JSON-serializable.
    """

    name: str
    inputs: tuple[str, ...]
    parameters: dict
    run: Callable[..., DataFrame]


class StagedJob:
    """A sequence of stages whose completion records are stored in the output's ``_stages/`` folder.

    A stage is marked incomplete before it starts and complete after it finishes. Its record stores its parameters
    and the previous stage's write ID, so rerunning a stage invalidates all downstream stages.
    """

    def __init__(self, source: str, output: Output, stages: Sequence[Stage]):
        self.source = source
        self.output = output
        self.stages = stages
        self._records = Folder(output.spark, output.path("_stages"))

    def run(
        self, only: Collection[str] | None = None, resume: bool = False
    ) -> list[str]:
        """Run all stages, or those listed in ``only``, and return the names of the stages that ran.

        With ``resume``, stages that are complete and up to date are skipped. All inputs are validated before
        anything is written.
        """
        stage_names = [stage.name for stage in self.stages]
        if unknown := set(only or ()) - set(stage_names):
            raise ValueError(
                f"unknown stages {sorted(unknown)}; the job has {stage_names}"
            )
        selected_stages = [
            stage for stage in self.stages if only is None or stage.name in only
        ]
        inputs = {
            stage.name: read_tables(self.output.spark, self.source, *stage.inputs)
            for stage in selected_stages
        }

        results = {}
        for stage in selected_stages:
            upstream_names = stage_names[: stage_names.index(stage.name)][-1:]
            lineage = {
                "source": self.source,
                "parameters": json.loads(json.dumps(stage.parameters)),
                "built_on": [
                    self._finished(name)["write_id"] for name in upstream_names
                ],
            }
            if resume and (self._record(stage.name) or {}).get("basis") == lineage:
                logger.info("%s: reused", stage.name)
                continue
            upstream_dfs = [
                results[name] if name in results else self.table(name)
                for name in upstream_names
            ]
            previous_record = self._record(stage.name) or {"complete": False}
            self._write_record(stage.name, complete=False)
            try:
                results[stage.name] = stage.run(*upstream_dfs, *inputs[stage.name])
            except StageRefused:
                self._write_record(stage.name, **previous_record)
                raise
            self._write_record(
                stage.name, complete=True, write_id=uuid.uuid4().hex, basis=lineage
            )
        return list(results)

    def table(self, name: str) -> DataFrame:
        """Read a stage's output table. Raises :class:`UnfinishedStage` if the stage has not completed."""
        self._finished(name)
        return self.output.read(name)

    def _write_record(self, name: str, **record) -> None:
        self._records.write_text(f"{name}.json", json.dumps(record, indent=2))

    def _record(self, name: str) -> dict | None:
        table_folder = Folder(self.output.spark, self.output.path(name))
        if not (self._records.has(f"{name}.json") and table_folder.is_complete()):
            return None
        try:
            record = json.loads(self._records.read_text(f"{name}.json"))
        except json.JSONDecodeError:
            return None
        return record if record["complete"] else None

    def _finished(self, name: str) -> dict:
        record = self._record(name)
        if record is None:
            raise UnfinishedStage(
                f"stage {name} is not complete in {self.output.folder}"
            )
        return record
