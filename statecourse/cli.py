"""Command-line interface. See ``python -m statecourse --help``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from statecourse.jobs.archive import MonthlyArchive
from statecourse.jobs.extract import MonthExtract, import_samples, load_observations
from statecourse.jobs.phenotype_screen import PhenotypeScreen
from statecourse.jobs.quality_gate import QualityGate
from statecourse.jobs.release import StudyRelease
from statecourse.jobs.resend_screen import ResendScreen
from statecourse.jobs.study import run_study
from statecourse.jobs.validation import ExportValidation
from statecourse.jobs.working_table import WorkingTable
from statecourse.plans import inputs
from statecourse.plans.catalogue import all_plans
from statecourse.protocol import STUDY_MONTH
from statecourse.session import build_session
from statecourse.sources.csv_files import write_csv
from statecourse.sources.tables import read_table, write_date_partitioned


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named analysis."""
    return all_plans()[args.plan].run(spark, args.data_dir)


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import a tidy CSV of samples into a new data directory."""
    return import_samples(spark, args.csv_path, args.data_dir)


def _partition_by_date(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the working table to a new data directory, partitioned by date for day and month reads."""
    write_date_partitioned(
        inputs.read_observations(spark, args.data_dir), args.output_dir
    )
    return inputs.read_observations(spark, args.output_dir)


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract one month from raw exports and show its genotype-by-experiment counts."""
    job = MonthExtract(spark, args.output_dir)
    job.run(args.exports_dir, args.month, args.year)
    return job.design.read()


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load raw exports into a typed table."""
    return load_observations(spark, args.exports_dir, args.output_dir).table


def _study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build all chart tables from raw exports and show the main curves."""
    return run_study(
        spark, args.exports_dir, args.output_dir, args.month, resume=not args.start_over
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate export lines and quarantine the invalid ones."""
    return ExportValidation(spark, args.output_dir).run(
        read_table(spark, args.data_dir, "export_lines")
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the archived samples partitioned by month."""
    archive = MonthlyArchive(spark, args.output_dir)
    archive.write_all(inputs.read_archive(spark, args.data_dir))
    return archive.inventory()


def _revise(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge revisions into the working table, creating it if it does not exist."""
    table = WorkingTable(spark, args.output_dir)
    if not table.store.exists():
        table.create(inputs.read_observations(spark, args.data_dir))
    table.merge(read_table(spark, args.data_dir, "sample_revisions"))
    return table.read()


def _screen_resends(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Filter out exports that only duplicate earlier ones."""
    return ResendScreen(spark, args.output_dir).run(
        read_table(spark, args.data_dir, "export_lines")
    )


def _run_quality_gate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the samples of fish that pass the quality checks and quarantine all other rows."""
    return QualityGate(spark, args.output_dir).run(
        inputs.read_observations(spark, args.data_dir)
    )


def _screen_phenotypes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score each fish against its experiment's wild-type controls and show each genotype's fingerprint."""
    return PhenotypeScreen(spark, args.output_dir).run(
        inputs.read_observations(spark, args.data_dir)
    )


def _release(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the working table as a set of related tables and show the manifest."""
    release = StudyRelease(spark, args.output_dir)
    release.publish(inputs.read_observations(spark, args.data_dir))
    return release.manifest.read()


_COMMANDS = {
    "run": (_run, "plan", "data_dir"),
    "import": (_import, "csv_path", "data_dir"),
    "by-date": (_partition_by_date, "data_dir", "output_dir"),
    "extract": (_extract, "exports_dir", "output_dir", "--month", "--year"),
    "load": (_load, "exports_dir", "output_dir"),
    "study": (_study, "exports_dir", "output_dir", "--month", "--start-over"),
    "validate": (_validate, "data_dir", "output_dir"),
    "archive": (_archive, "data_dir", "output_dir"),
    "revise": (_revise, "data_dir", "output_dir"),
    "resends": (_screen_resends, "data_dir", "output_dir"),
    "gate": (_run_quality_gate, "data_dir", "output_dir"),
    "phenotypes": (_screen_phenotypes, "data_dir", "output_dir"),
    "release": (_release, "data_dir", "output_dir"),
}

_ARGUMENTS = {
    "plan": {
        "choices": all_plans(),
        "metavar": "name",
        "help": "a name shown by 'list'",
    },
    "data_dir": {"help": "folder of the study's Parquet tables"},
    "csv_path": {"help": "a CSV file with a header, or a folder of them"},
    "exports_dir": {"help": "folder of the rigs' CSV files"},
    "output_dir": {"help": "folder for the job's tables"},
    "--month": {
        "type": int,
        "choices": range(1, 13),
        "default": STUDY_MONTH,
        "metavar": "1..12",
    },
    "--year": {"type": int, "help": "by default the month of every year is kept"},
    "--start-over": {
        "action": "store_true",
        "help": "ignore what an earlier run finished",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="statecourse", description="Sleep and activity analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named analyses.")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.add_argument(
            "--master", help="Spark master URL; by default as Spark is configured"
        )
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--rows", type=int, default=20, help="how many rows of the result to print"
        )
        output_group.add_argument(
            "--csv",
            metavar="FOLDER",
            help="save the whole result as CSV in a new folder",
        )
        output_group.add_argument(
            "--parquet", metavar="FOLDER", help="the same, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for plan in all_plans().values():
            print(f"{plan.topic:<12}{plan.name:<35}{plan.summary}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("statecourse").setLevel(logging.INFO)
    result_df = args.action(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if args.csv:
        write_csv(result_df, args.csv)
    elif args.parquet:
        result_df.write.parquet(args.parquet)
    else:
        result_df.show(args.rows, truncate=40)
