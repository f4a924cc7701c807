"""Jobs that compute a set of reports and write each to its own table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.operators import engagement, experiments, profiling
from playtally.operators.bootstrap import ITERATIONS, ab_bootstrap
from playtally.operators.frames import union_frames, union_with_label
from playtally.parallel import run_concurrently
from playtally.schemas import FACT_TABLES, STORED_TABLES
from playtally.session import default_settings
from playtally.sources.dataset import Dataset
from playtally.storage.filesystem import require_path
from playtally.storage.versioned import VersionedTable

SUMMARY = "run_summary"


def read_report(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the latest complete version of a report from an output folder."""
    return VersionedTable(spark, f"{output}/{name}").read()


class ReportRun:
    """A resumable run of a reporting job that writes to an output folder.

    Each report stores run metadata: the `job`, the fingerprint of the input `data`, and the run
    number. Resuming an interrupted run skips a report only if all three match.
    Rerunning a completed job, or resuming with different or modified inputs, overwrites every report.
    """

    def __init__(self, job: str, data: Dataset, output: str) -> None:
        self.spark = data.spark
        self.output = require_path(output, "output folder")
        self._summary = VersionedTable(self.spark, f"{self.output}/{SUMMARY}")
        self._reports: dict[str, VersionedTable] = {}
        self._identity = {
            "job": job,
            "input": data.fingerprint(),
            "run": self._summary.latest_number() + 1,
        }

    def write(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build and write reports concurrently, skipping any that this run has already written."""

        def write_report(name: str) -> None:
            self._reports[name].replace(builders[name](), notes=self._identity)

        self._reports |= {
            name: VersionedTable(self.spark, f"{self.output}/{name}")
            for name in builders
        }
        run_concurrently(
            self.spark,
            write_report,
            [
                name
                for name in builders
                if self._reports[name].notes() != self._identity
            ],
        )

    def read(self, name: str) -> DataFrame:
        """Read one of this run's reports from storage."""
        return self._reports[name].read()

    def finish(self) -> DataFrame:
        """Complete the run and return its summary: report and row_count, counted from the written tables."""
        row_counts = {
            name: self.read(name).agg(F.count("*").alias("row_count"))
            for name in self._reports
        }
        self._summary.replace(
            union_with_label(row_counts, "report"), notes=self._identity
        )
        return self._summary.read()


def run_reports(
    data: Dataset,
    builders: Mapping[str, Callable[[], DataFrame]],
    output: str,
    shared_dfs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Write independent reports in one resumable run and return their row counts.

    `shared_dfs` lists DataFrames that several reports depend on. They are cached lazily for the run,
    so Spark computes each once, and only if an unfinished report needs it.
    """
    run = ReportRun(", ".join(builders), data, output)
    with ExitStack() as cleanup:
        # Let AQE coalesce the partitions of cached DataFrames, as it does for uncached ones.
        with default_settings(
            data.spark,
            {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
        ):
            for df in shared_dfs:
                cleanup.callback(df.persist().unpersist)
        run.write(builders)
    return run.finish()


def write_with_report(
    data: Dataset,
    output: str,
    name: str,
    fit: Callable[[], DataFrame],
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write a model's results as `name`, then a report computed from the stored rows. Return the results."""
    run = ReportRun(name, data, output)
    run.write({name: fit})
    run.write({report_fn.__name__: lambda: report_fn(run.read(name))})
    run.finish()
    return run.read(name)


def profile_declared_columns(data: Dataset) -> DataFrame:
    """Run `column_profile` on each stored table's declared columns, labelled with table_name."""
    return union_with_label(
        {
            table.name: profiling.column_profile(
                data.table(table).select(*table.columns)
            )
            for table in STORED_TABLES
        }
    )


def describe_money_columns(data: Dataset) -> DataFrame:
    """Run `describe` on each fact table's money column, labelled with table_name and column_name."""
    return union_frames(
        profiling.describe(data.table(table), table.money_column).select(
            F.lit(table.name).alias("table_name"),
            F.lit(table.money_column).alias("column_name"),
            "*",
        )
        for table in FACT_TABLES
    )


def profile_dataset(data: Dataset, output: str) -> DataFrame:
    """Write the column profile, amounts per event type and daily active users. Return the column profile.

    Loading the tables validates their declared types, including dates and timestamps.
    """
    profile = profile_declared_columns(data)

    def build_column_profile() -> DataFrame:
        return profile.join(
            describe_money_columns(data).drop("value_count"),
            ["table_name", "column_name"],
            "left",
        )

    run = ReportRun("profile", data, output)
    run.write(
        {
            "column_profile": build_column_profile,
            "amounts_by_event_type": lambda: profiling.describe(
                data.events, "amount", by=["event_type"]
            ),
            "dau": lambda: engagement.dau(data.sessions),
        }
    )
    run.finish()
    return run.read("column_profile")


def _build_readout(
    participant_metric: DataFrame, srm_check: DataFrame, guardrails: DataFrame
) -> DataFrame:
    def pivot_metric(name: str, arm: str) -> Column:
        return F.max(F.when(F.col("metric") == name, F.col(f"value_{arm}")))

    labels = {
        "retention": experiments.RETENTION_METRIC,
        "minutes": experiments.LENGTH_METRIC,
    }
    pivoted_guardrails = guardrails.groupBy("test_name").agg(
        *[
            pivot_metric(name, arm).alias(f"{label}_{arm}")
            for label, name in labels.items()
            for arm in experiments.ARMS
        ]
    )
    effect = experiments.compare_arms(participant_metric, "metric", ["test_name"])
    return (
        srm_check.select(
            "test_name", "n_a", "n_b", F.col("p_value").alias("srm_p_value")
        )
        .join(
            effect.select("test_name", "mean_a", "mean_b", "uplift_pct", "p_value"),
            "test_name",
        )
        .join(pivoted_guardrails, "test_name")
    )


def ab_readout(data: Dataset, output: str, iterations: int = ITERATIONS) -> DataFrame:
    """Evaluate every A/B test and return the readout, one row per test.

    Writes excluded_assignments, split_check, participant_metric, guardrails, readout,
    uplift_interval and segments. The last three are computed from the written tables, so sessions
    and events are each read once.
    """
    assignments = data.assignments
    run = ReportRun(f"readout with {iterations} resamples", data, output)
    run.write(
        {
            "participant_metric": lambda: experiments.ab_user_metric(
                assignments, data.events
            ),
            "guardrails": lambda: experiments.ab_guardrails(assignments, data.sessions),
            "split_check": lambda: experiments.ab_srm(assignments),
            "excluded_assignments": lambda: experiments.excluded_assignments(
                assignments
            ),
        }
    )
    participant_metric = run.read("participant_metric")
    run.write(
        {
            "uplift_interval": lambda: ab_bootstrap(participant_metric, iterations),
            "segments": lambda: experiments.ab_segments(
                participant_metric, data.players
            ),
            "readout": lambda: _build_readout(
                participant_metric, run.read("split_check"), run.read("guardrails")
            ),
        }
    )
    run.finish()
    return run.read("readout")
