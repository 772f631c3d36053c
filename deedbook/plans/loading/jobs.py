"""Idempotent jobs that load sales into a store.

Each job takes a batch name. Rerunning a committed batch is a no-op. Retrying an interrupted batch
starts from the same committed state, so it issues the same IDs and writes no duplicate rows.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, to_json, when

from deedbook.functions.keys import has_usable_outcode
from deedbook.operators.cleaning import with_standard_key
from deedbook.operators.grouping import last_row_per_group
from deedbook.operators.matching import build_postcode_manifest
from deedbook.operators.parsing import parse_region, filter_rejected, with_file_month
from deedbook.plans.loading.changes import plan_changes
from deedbook.plans.loading.rules import LoadRules, LookupScope
from deedbook.schema import NAME_FIELDS
from deedbook.sources.batches import TableSet
from deedbook.sources.documents import from_envelopes, parse_envelopes, to_envelopes
from deedbook.sources.scratch import materialise
from deedbook.sources.store import PropertyStore


class RejectedLinesError(ValueError):
    """Raised when a strict load finds malformed lines. Nothing is written to the store."""


def prepare_for_load(
    parsed: DataFrame, rules: LoadRules, store: PropertyStore | None
) -> DataFrame:
    """Apply the store's key format and keep `raw_line` only for rows that may be quarantined."""
    if store and store.has_standard_keys():
        parsed = with_standard_key(parsed)
    may_be_quarantined = isnotnull("reason") | ~has_usable_outcode(
        rules.min_outcode_length
    )
    pruned = parsed.withColumn(
        "raw_line", when(may_be_quarantined, col("raw_line"))
    ).drop(*NAME_FIELDS)
    return with_file_month(pruned)


def split_valid_and_rejected(
    parsed: DataFrame, rules: LoadRules
) -> tuple[DataFrame, DataFrame]:
    """Return the keyed sales and the rejected lines. In strict mode, raise if any are rejected."""
    rejects = filter_rejected(parsed)
    if rules.strict:
        reject_count, first_reject = rejects.agg(
            count("*"), F.min(struct("seq", "reason"))
        ).first()
        if reject_count:
            raise RejectedLinesError(
                f"{reject_count} unreadable lines; the first is line {first_reject.seq} ({first_reject.reason})"
            )
    return parsed.filter("reason IS NULL").drop("reason"), rejects


def ingest_parsed_lines(
    parsed: DataFrame, rules: LoadRules, store: PropertyStore | None = None
) -> tuple[DataFrame, DataFrame]:
    """Materialise the lines so parsing runs once, and return the keyed sales and rejected lines."""
    return split_valid_and_rejected(
        materialise(prepare_for_load(parsed, rules, store)), rules
    )


def add_sales(
    store: PropertyStore,
    name: str,
    sales: DataFrame,
    rules: LoadRules,
    rejects: DataFrame | None = None,
    manifest: DataFrame | None = None,
) -> None:
    """Append keyed sales and their new properties, and update the counters, in a single batch."""
    batch = store.begin(name)
    changes = plan_changes(store, batch, sales, rules, manifest)
    batch.append("properties", changes.properties)
    batch.append("transactions", changes.transactions)
    batch.replace("counters", changes.counters)
    quarantined = (
        changes.dropped if rejects is None else rejects.unionByName(changes.dropped)
    )
    batch.append("quarantine", quarantined)
    batch.commit()


def update_store(
    store: PropertyStore, name: str, lines: DataFrame, rules: LoadRules = LoadRules()
) -> None:
    """Load an extract's sales, reusing existing property IDs and generating IDs for the rest.

    Duplicate lines, change records and delete records are appended like any other record.
    """
    if not store.is_finished(name):
        sales, rejects = ingest_parsed_lines(
            parse_region(lines, rules.region), rules, store
        )
        add_sales(store, name, sales, rules, rejects)


def load_history(
    store: PropertyStore, name: str, lines: DataFrame, rules: LoadRules = LoadRules()
) -> None:
    """Load a full extract of a region that is not yet in the store.

    Matching against stored properties is skipped, but IDs still continue from the store's counters.
    """
    update_store(store, name, lines, replace(rules, lookup=LookupScope.NONE))


def apply_monthly_updates(
    store: PropertyStore, lines: DataFrame, rules: LoadRules = LoadRules()
) -> None:
    """Run one update per monthly file, oldest first, skipping months that are already loaded."""
    for (month,) in (
        lines.select("file_month").distinct().orderBy("file_month").collect()
    ):
        update_store(
            store, month.isoformat(), lines.filter(col("file_month") == month), rules
        )


def stage_batch(
    staging: TableSet, name: str, lines: DataFrame, rules: LoadRules = LoadRules()
) -> None:
    """Write keyed sales as JSON lines with a postcode manifest (step 1 of a staged update).

    This step needs no access to the store. Malformed lines go to the staging quarantine table.
    """
    if staging.is_finished(name):
        return
    sales, rejects = ingest_parsed_lines(parse_region(lines, rules.region), rules)
    batch = staging.begin(name)
    batch.append("sales", to_envelopes(sales), format="json")
    batch.append("postcodes", build_postcode_manifest(sales))
    batch.append("quarantine", rejects)
    batch.commit()


def apply_staged(
    store: PropertyStore, name: str, staging: TableSet, rules: LoadRules = LoadRules()
) -> None:
    """Load a staged batch using only the staged files and the store (step 2 of a staged update)."""
    if store.is_finished(name):
        return
    envelopes = staging.read("sales", name).withColumns(
        {
            "raw_line": to_json(struct("key", "value")),
            "reason": lit(None).cast("string"),
        }
    )
    sales, _ = ingest_parsed_lines(from_envelopes(envelopes), rules, store)
    # Staged postcodes keep their source format, so they may not match those of a rekeyed store.
    manifest = None if store.has_standard_keys() else staging.read("postcodes", name)
    add_sales(store, name, sales, rules, manifest=manifest)


def resume_staged_lines(
    store: PropertyStore, name: str, lines: DataFrame, rules: LoadRules = LoadRules()
) -> None:
    """Resume an interrupted update from its staged envelopes, some of which may be corrupt."""
    if not store.is_finished(name):
        sales, rejects = ingest_parsed_lines(parse_envelopes(lines), rules, store)
        add_sales(store, name, sales, rules, rejects)


def backfill(
    store: PropertyStore, name: str, lines: DataFrame, rules: LoadRules = LoadRules()
) -> None:
    """Load an extract's transactions that the store lacks, keeping the last line per `tran_uid`."""
    if store.is_finished(name):
        return
    sales, rejects = ingest_parsed_lines(
        parse_region(lines, rules.region), rules, store
    )
    stored_uids = store.transactions().select("tran_uid").distinct()
    missing_sales = last_row_per_group(sales, ["tran_uid"], "seq").join(
        stored_uids, "tran_uid", "left_anti"
    )
    add_sales(store, name, materialise(missing_sales), rules, rejects)
