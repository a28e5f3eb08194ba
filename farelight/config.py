"""Where jobs write: the workspace holding the clean table, documents and run state.

A workspace is a folder on storage every executor can reach.  Jobs take it
as an argument; when none is given they make a new one per run under the
setting ``spark.farelight.warehouse`` or, failing that, under the shared
checkpoint folder the cluster names in ``spark.checkpoint.dir``.  Only a
local-mode session without either setting falls back to a fresh temporary
folder (one machine, so it is shared by every task).
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

WAREHOUSE_SETTING = "spark.farelight.warehouse"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for job output and lineage cuts, from the session's settings."""
    configured = spark.conf.get(WAREHOUSE_SETTING, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"no shared folder: set {WAREHOUSE_SETTING} or spark.checkpoint.dir to storage all executors reach")
    folder = tempfile.mkdtemp(prefix="farelight-")
    sc.setCheckpointDir(folder)
    return folder


def now_iso() -> str:
    """Current local time in ISO format, as documents stamp their generation time."""
    return datetime.now().isoformat()


@dataclass(frozen=True)
class Workspace:
    """Folders of one deployment: ``clean`` table, published ``documents`` and job ``state``."""

    root: str

    @property
    def clean(self) -> str:
        return f"{self.root}/clean/fhvhv"

    @property
    def documents(self) -> str:
        return f"{self.root}/documents"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    def run_folder(self, label: str) -> str:
        """A new folder for one run's intermediate tables."""
        return f"{self.state}/{label}-{uuid.uuid4().hex[:12]}"

    @classmethod
    def resolve(cls, spark: SparkSession, label: str, root: str | None = None) -> "Workspace":
        """The given workspace, or a new one for this run under the shared folder."""
        if root:
            return cls(root.rstrip("/"))
        stamp = datetime.now().strftime("%Y%m%d-%H%M%S")
        return cls(f"{shared_folder(spark)}/farelight/{label}-{stamp}-{uuid.uuid4().hex[:8]}")
