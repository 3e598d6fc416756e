"""The procurement modules: tables, keys, change logs and the stored ``contract_view`` result.

Column names follow the flattened ``header_<module>_<object>__<field>`` convention. Three base
tables (projects, suppliers, contracts) are joined into ``contract_view``; each has a change log
of ``(key, UpdateTimestamp, load_ts)``; ``refresh_runs`` records the windows past refreshes
covered; ``workflow_documents`` holds the JSON join definitions.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewdelta.operators.changes import changed_keys
from viewdelta.operators.graph import Link
from viewdelta.operators.workflow import WorkflowStep
from viewdelta.sources.changes import read_change_log
from viewdelta.sources.tables import read_table

P = "header_project_projectdocument__"
S = "header_supplier_supplierprofile__"
C = "header_contract_clmdetails__"

PROJECTS = "project_documents"
SUPPLIERS = "supplier_profiles"
CONTRACTS = "contract_details"
OBJECT_CODES = "object_codes"
STORED_VIEW = "contract_view"
VIEW_WORKFLOW = "contract_view"

MODULES = (PROJECTS, SUPPLIERS, CONTRACTS)
MODULE_KEYS = {PROJECTS: P + "id", SUPPLIERS: S + "id", CONTRACTS: C + "id"}
BASE_KEYS = {**MODULE_KEYS, OBJECT_CODES: "objectcode"}
LOG_OF = {PROJECTS: "project_changes", SUPPLIERS: "supplier_changes", CONTRACTS: "contract_changes"}

# The two joins of contract_view: projects to their supplier, projects to their contracts.
PROJECT_SUPPLIER = Link(PROJECTS, (P + "supplier_id",), SUPPLIERS, (S + "id",), "left", "project_supplier")
PROJECT_CONTRACT = Link(PROJECTS, (P + "id",), CONTRACTS, (C + "project_id",), "left", "contract_view")
VIEW_LINKS = (PROJECT_SUPPLIER, PROJECT_CONTRACT)
# The same joins as written in the workflow: the second step starts from the first one's result.
VIEW_STEPS = (
    WorkflowStep("project_supplier", PROJECTS, (P + "supplier_id",), SUPPLIERS, (S + "id",), "left"),
    WorkflowStep("contract_view", "project_supplier", (P + "id",), CONTRACTS, (C + "project_id",), "left"),
)

# Columns of the stored contract_view result, in order (refreshed_at comes last).
VIEW_COLUMNS = [
    P + "id", P + "name", P + "supplier_id", P + "status",
    S + "id", S + "name", S + "country",
    C + "id", C + "project_id", C + "supplier_id", C + "value", C + "status",
]
REFRESHED_AT = "refreshed_at"


class Procurement:
    """Lazy access to the procurement tables stored as ``<data_dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))

    def modules(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in MODULES}

    def log(self, table: str) -> DataFrame:
        """The change log of a module table, read with its declared schema."""
        return read_change_log(self.spark, self.path(LOG_OF[table]), MODULE_KEYS[table])

    def logs(self, tables=MODULES) -> dict[str, tuple[DataFrame, str]]:
        """``table_name -> (log, key column)`` for the given module tables."""
        return {t: (self.log(t), MODULE_KEYS[t]) for t in tables}

    @cached_property
    def cutoff(self) -> str:
        """End of the window covered by the last successful ``contract_view`` refresh."""
        return last_success_until(self.table("refresh_runs"), VIEW_WORKFLOW)

    def seeds(self, tables=MODULES, since: str | None = None) -> DataFrame:
        """Distinct changed keys since the cutoff (or ``since``) as ``(table_name, key)``."""
        return changed_keys(self.logs(tables), since or self.cutoff)


def last_success_until(runs: DataFrame, workflow: str) -> str:
    """``until_ts`` of the newest succeeded run of ``workflow`` as zone-less text.

    Failed and unfinished runs never advance the window. The single scalar is the only value
    brought to the driver; it becomes a literal predicate that the log scans push down.
    """
    row = (runs.where((F.col("workflow_name") == workflow) & (F.col("status") == "succeeded"))
           .agg(F.max("until_ts").cast("string").alias("until")).first())
    if row is None or row["until"] is None:
        raise ValueError(f"no succeeded run of workflow {workflow!r}")
    return row["until"]
