"""CLI command handlers. The first line of a docstring is the command's help text."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from deedbook import catalogue
from deedbook.cli.arguments import (
    COLLECTIONS,
    ArgumentAdder,
    argument,
    build_collection,
    collection_arguments,
    build_collections,
    input_group,
    read_lines_from_args,
    month,
    rule_group,
    build_load_rules,
    build_store,
    store_group,
    summary,
)
from deedbook.plans.extracts import export, ingest
from deedbook.plans.loading import external, jobs, migration, readmission, second_store
from deedbook.plans.upkeep import merges, rekeying, repairs, retraction
from deedbook.sources.batches import TableSet
from deedbook.streaming import records, totals
from deedbook.streaming.feed import FileFeed
from deedbook.streaming.store import keep_store_updated

LOAD_JOBS = {
    "load": jobs.load_history,
    "update": jobs.update_store,
    "backfill": jobs.backfill,
    "resume": jobs.resume_staged_lines,
}
MERGE_JOBS = {
    "apply-corrections": merges.merge_corrections,
    "upsert-addresses": merges.upsert_addresses,
    "merge-store": second_store.merge_store,
}
INGEST_JOBS = {
    "extract": ingest.ingest_extract,
    "months": ingest.ingest_monthly_files,
    "regions": ingest.split_by_region,
    "documents": ingest.route_documents,
}
STREAM_JOBS = {
    "distinct-sales": records.pass_on_new_records,
    "latest-sales": records.track_latest_sales,
    "corrections": records.pair_corrections,
    "district-totals": totals.track_district_totals,
    "closed-months": totals.publish_closed_months,
}
REPAIR_JOBS = {
    "copies": repairs.remove_copies,
    "duplicates": repairs.merge_duplicates,
    "collisions": repairs.reissue_colliding_ids,
    "counters": repairs.recount,
    "small-files": repairs.compact,
}


def _report_batch(spark: SparkSession, args: Namespace) -> None:
    store = build_store(spark, args)
    for table in ("properties", "transactions", "quarantine"):
        if store.has(table, args.batch):
            print(
                f"{table}: {store.read(table, args.batch).count()} rows from batch {args.batch}"
            )


def _load(spark: SparkSession, args: Namespace) -> None:
    rules = build_load_rules(args)
    lines = read_lines_from_args(spark, args, region=rules.region)
    LOAD_JOBS[args.command](build_store(spark, args), args.batch, lines, rules)
    _report_batch(spark, args)


def _merge(spark: SparkSession, args: Namespace) -> None:
    MERGE_JOBS[args.command](
        build_store(spark, args), args.batch, read_lines_from_args(spark, args)
    )


def _stage(spark: SparkSession, args: Namespace) -> None:
    """Write a batch's keyed sales and postcodes to a staging area."""
    staging = TableSet(spark, args.staging)
    rules = build_load_rules(args)
    jobs.stage_batch(
        staging,
        args.batch,
        read_lines_from_args(spark, args, region=rules.region),
        rules,
    )


def _apply_staged(spark: SparkSession, args: Namespace) -> None:
    """Load a staged batch into the store."""
    staging = TableSet(spark, args.staging)
    jobs.apply_staged(
        build_store(spark, args), args.batch, staging, build_load_rules(args)
    )
    _report_batch(spark, args)


def _import(spark: SparkSession, args: Namespace) -> None:
    counters_collection = build_collection(args, "counters")
    counters = (
        external.read_counters(spark, counters_collection)
        if counters_collection
        else None
    )
    migration.import_documents(
        build_store(spark, args), read_lines_from_args(spark, args), counters
    )


def _reprocess_quarantine(spark: SparkSession, args: Namespace) -> None:
    readmission.readmit_sales(build_store(spark, args), args.batch)
    _report_batch(spark, args)


def _forward(spark: SparkSession, args: Namespace) -> None:
    external.forward_batch(
        build_store(spark, args), args.batch, build_collections(args)
    )


def _update_external(spark: SparkSession, args: Namespace) -> None:
    rules = build_load_rules(args)
    lines = read_lines_from_args(spark, args, region=rules.region)
    external.update_collections(build_collections(args), args.batch, lines, rules)


def _retract(spark: SparkSession, args: Namespace) -> None:
    """Roll back a monthly file from the store."""
    retraction.retract_month(build_store(spark, args), args.month)


def _rekey(spark: SparkSession, args: Namespace) -> None:
    rekeying.rekey(build_store(spark, args))


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Write monthly files to a feed."""
    FileFeed(spark, args.feed).deliver(
        args.batch, read_lines_from_args(spark, args, monthly=True)
    )


def _consume_feed(spark: SparkSession, args: Namespace) -> None:
    """Load feed records that arrived since the last run into the store."""
    keep_store_updated(
        FileFeed(spark, args.feed).lines(),
        build_store(spark, args),
        build_load_rules(args),
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table derived from a feed."""
    STREAM_JOBS[args.kind](
        FileFeed(spark, args.feed).lines(), TableSet(spark, args.output)
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Parse raw lines into typed tables without loading them into a store."""
    lines = read_lines_from_args(spark, args, monthly=args.kind == "months")
    INGEST_JOBS[args.kind](TableSet(spark, args.output), lines)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Run the selected repair job on the store."""
    REPAIR_JOBS[args.kind](build_store(spark, args))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the store as JSON documents, an extract or a flat sales table."""
    store = build_store(spark, args)
    target = TableSet(spark, args.output)
    tables = store.read("properties"), store.read("transactions")
    if args.kind == "documents":
        export.export_documents(target, *tables, args.page_size)
    elif args.kind == "extract":
        export.export_extract(target, *tables)
    else:
        export.publish_sales(target, *tables)
    print(*target.paths(args.kind))


def _status(spark: SparkSession, args: Namespace) -> None:
    """Show the batch status and table paths of a store or other output."""
    store = build_store(spark, args)
    commit = store.last_commit()
    print("finished:", ", ".join(commit.batches) or "none")
    print("unfinished:", store.unfinished_batch() or "none")
    for table in commit.tables:
        print(f"{table}:", *store.paths(table), sep="\n  ")


def _abandon(spark: SparkSession, args: Namespace) -> None:
    """Abort an unfinished batch so that another one can start."""
    build_store(spark, args).abandon_unfinished()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    result_df = catalogue.get_all_queries()[args.name](spark, args.tables)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def add_commands(parser_factory: Callable[..., ArgumentParser]) -> None:
    def add(
        name: str, handler: Callable, *groups: ArgumentAdder, about: object = None
    ) -> None:
        help_text = summary(about or handler)
        parser = parser_factory(name, help=help_text, description=help_text)
        parser.set_defaults(run=handler)
        for add_arguments in groups:
            add_arguments(parser)

    batch_arg = argument(
        "--batch", required=True, help="name of the batch, which runs only once"
    )
    staging_arg = argument(
        "--staging", required=True, help="root folder of the staging area"
    )
    feed_arg = argument("--feed", required=True, help="root folder of the feed")
    output_arg = argument("--output", required=True, help="root folder to write to")
    for name, job in LOAD_JOBS.items():
        add(name, _load, input_group, batch_arg, store_group, rule_group, about=job)
    for name, job in MERGE_JOBS.items():
        add(name, _merge, input_group, batch_arg, store_group, about=job)
    add("stage", _stage, input_group, batch_arg, staging_arg, rule_group)
    add("apply-staged", _apply_staged, batch_arg, staging_arg, store_group, rule_group)
    counters_group = collection_arguments(optional=["counters"])
    add(
        "import",
        _import,
        input_group,
        store_group,
        counters_group,
        about=migration.import_documents,
    )
    add(
        "readmit",
        _reprocess_quarantine,
        batch_arg,
        store_group,
        about=readmission.readmit_sales,
    )
    target_group = collection_arguments(["properties", "transactions"], ["counters"])
    add(
        "forward",
        _forward,
        batch_arg,
        store_group,
        target_group,
        about=external.forward_batch,
    )
    external_groups = (
        input_group,
        batch_arg,
        collection_arguments(COLLECTIONS),
        rule_group,
    )
    add(
        "update-external",
        _update_external,
        *external_groups,
        about=external.update_collections,
    )
    add(
        "retract",
        _retract,
        argument("month", type=month, help="the file's yyyy-MM"),
        store_group,
    )
    add("rekey", _rekey, store_group, about=rekeying.rekey)
    add("deliver", _deliver, input_group, batch_arg, feed_arg)
    add("follow", _consume_feed, feed_arg, store_group, rule_group)
    add("stream", _stream, argument("kind", choices=STREAM_JOBS), feed_arg, output_arg)
    add(
        "ingest",
        _ingest,
        argument("kind", choices=INGEST_JOBS),
        input_group,
        output_arg,
    )
    add("repair", _repair, argument("kind", choices=REPAIR_JOBS), store_group)
    add(
        "export",
        _export,
        argument("kind", choices=("documents", "extract", "sales")),
        argument(
            "--page-size",
            type=int,
            default=10_000,
            help="sales per document; 0 for all",
        ),
        store_group,
        output_arg,
    )
    add("status", _status, store_group)
    add("abandon", _abandon, store_group)
    add(
        "query",
        _query,
        argument("name", choices=catalogue.get_all_queries(), metavar="name"),
        argument("--tables", required=True, help="folder of input tables, or a store"),
        argument(
            "--save", help="write the result here as Parquet instead of showing it"
        ),
    )
