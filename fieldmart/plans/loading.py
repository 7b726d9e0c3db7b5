"""Load jobs: archives to tables, replication, copies, profiles and the full rebuild.

The order of a full rebuild is: fetch and unpack the survey archives, load species,
sites and birds from their CSV members, replicate and copy tickets and events, then
build the models.  Every table write goes through ``TableStore.replace``, so each step
is idempotent and a failed step leaves the previous table in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldmart.operators.compare import row_counts
from fieldmart.operators.graph import checkpointed
from fieldmart.plans import inputs
from fieldmart.plans.models import all_birds, combine_checklists, daily_tickets, read_birds, top_birds_by_year
from fieldmart.session import new_run_id, warehouse_root
from fieldmart.sources import archives as arc
from fieldmart.sources import typed_csv
from fieldmart.sources.csv_files import combine_csv
from fieldmart.sources.replication import (
    append_new_rows,
    balanced_cuts,
    delivered_ranges,
    full_refresh,
    target_name,
)
from fieldmart.sources.tables import TableStore
from fieldmart.streaming.jobs import CHECKLIST_CSV_SCHEMA

CHECKLIST_ARCHIVES = ("checklist_2020", "checklist_2023")
SITE_ARCHIVE = "site_description_data"
SPECIES_ARCHIVE = "species_translation_data"

SPECIES_TEXT_COLUMNS = ("species_code", "alt_full_spp_code", "scientific_name", "american_english_name")
SITE_TEXT_COLUMNS = ("loc_id", "proj_period_id", "population_atleast", "count_area_size_sq_m_atleast")

# The checklist files' columns with counts as numbers; lines with other counts don't fit.
COUNTED_CHECKLISTS = T.StructType(
    [T.StructField(f.name, T.LongType() if f.name == "HOW_MANY" else f.dataType) for f in CHECKLIST_CSV_SCHEMA]
)

# Source tables of the operational database, with their keys, and how many ranges read them.
REPLICATED = {inputs.TICKETS: "ticket_id", inputs.EVENTS: "event_id"}
KEY_RANGES = 16

MEMBER_COLUMNS = ["archive_name", "source_url", "modified_at", "member_name", "size", "error"]


def landing_root(spark: SparkSession) -> str:
    """Folder for unpacked archive members of one run, under the warehouse folder."""
    return f"{warehouse_root(spark)}/landing/{new_run_id()}"


def csv_members(members: DataFrame, archive_names: tuple[str, ...]) -> list[str]:
    """Paths of the CSV members of the named, cleanly extracted archives, in name order.

    Archives with any error row are skipped.  Only the member paths reach the driver.
    """
    clean = (
        members.groupBy("source_url", "modified_at")
        .agg(F.count("error").alias("_errors"))
        .where(F.col("_errors") == 0)
    )
    rows = (
        members.join(clean, ["source_url", "modified_at"])
        .where(F.col("archive_name").isin(*archive_names))
        .where(F.lower(F.col("member_name")).endswith(".csv"))
        .select("archive_name", "modified_at", "member_name", "path")
        .collect()
    )
    order = {name: i for i, name in enumerate(archive_names)}
    rows.sort(key=lambda r: (order[r["archive_name"]], r["modified_at"], r["member_name"]))
    return [r["path"] for r in rows]


def load_members(
    store: TableStore, table: str, paths: list[str], text_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Replace ``table`` with the rows of all CSV files; ragged lines go to its quarantine."""
    read = combine_csv(store.spark, paths, text_columns=text_columns)
    origin = {"csv_file_paths": ",".join(paths), "num_source_files": str(len(paths))}
    store.replace(f"{table}_csv_quarantine", read.quarantine, origin=origin)
    return store.version(store.replace(table, read.rows, origin=origin))


def load_species_csv(store: TableStore, members: DataFrame) -> DataFrame:
    paths = csv_members(members, (SPECIES_ARCHIVE,))
    return load_members(store, "species", paths, SPECIES_TEXT_COLUMNS)


def load_sites_csv(store: TableStore, members: DataFrame) -> DataFrame:
    paths = csv_members(members, (SITE_ARCHIVE,))
    return load_members(store, "sites", paths, SITE_TEXT_COLUMNS)


def combine_checklist_csvs(store: TableStore, members: DataFrame) -> DataFrame:
    return load_members(store, "birds", csv_members(members, CHECKLIST_ARCHIVES))


def load_checklists_with_schema(
    store: TableStore, members: DataFrame, schema: T.StructType = COUNTED_CHECKLISTS, **options
) -> DataFrame:
    """Replace ``birds`` with the checklist lines that fit ``schema``; see ``typed_csv.load``."""
    paths = csv_members(members, CHECKLIST_ARCHIVES)
    return typed_csv.load(store, "birds", paths, schema, **options)


def replicate(store: TableStore, source: DataFrame, table: str, ranges: int = KEY_RANGES) -> DataFrame:
    """Snapshot a source table, read in parallel ranges of its key."""
    cuts = balanced_cuts(source, REPLICATED[table], ranges)
    return full_refresh(store, source, table, table.replace("_", ".", 1), (REPLICATED[table], cuts))


def replicate_in_key_ranges(store: TableStore, sources: dict[str, DataFrame], ranges: int = KEY_RANGES) -> DataFrame:
    """Snapshot each source table and report what every key range delivered."""
    reports = []
    for table, source in sources.items():
        key = REPLICATED[table]
        cuts = balanced_cuts(source, key, ranges)
        snapshot = full_refresh(store, source, table, table.replace("_", ".", 1), (key, cuts))
        reports.append(delivered_ranges(snapshot, key, cuts).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def replicate_new_events(store: TableStore, source: DataFrame) -> DataFrame:
    """Add the events that reached the source since the last run to ``public_events``."""
    return append_new_rows(
        store, source, target_name("public", "events"), "received_at", "public.events"
    )


def compare_loads(store: TableStore, routes: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per table: rows of each of its two loads, rows that both have, and rows that only one has.

    ``routes`` maps a table's name to its rows by route a and by route b.  Equal rows are matched one to one.
    What is left over goes to table ``load_differences``, one line per distinct row with its number of copies.
    """
    counted = [
        row_counts(a, b).select(F.lit(name).alias("table_name"), "*") for name, (a, b) in routes.items()
    ]
    counts = checkpointed(reduce(DataFrame.unionAll, counted))
    surplus = F.col("in_first") - F.col("in_second")
    left_over = counts.where(surplus != 0).select(
        "table_name",
        F.when(surplus > 0, "a").otherwise("b").alias("route"),
        F.abs(surplus).alias("n_rows"),
        F.transform("row", lambda text: F.when(text.startswith("="), text.substr(F.lit(2), F.length(text))).otherwise(text)).alias("values"),
    )
    store.replace("load_differences", left_over, origin={"compared_tables": ",".join(routes)})
    matched = F.least("in_first", "in_second")
    found = counts.groupBy("table_name").agg(
        F.sum("in_first").alias("rows_a"), F.sum("in_second").alias("rows_b"), F.sum(matched).alias("rows_equal")
    )
    # A table that is empty by both routes is compared too.
    names = store.spark.createDataFrame([(name,) for name in routes], "table_name string")
    return names.join(found, "table_name", "left").na.fill(0).select(
        "*", (F.col("rows_a") - F.col("rows_equal")).alias("only_a"), (F.col("rows_b") - F.col("rows_equal")).alias("only_b")
    )


def _extracted(spark: SparkSession, tables_dir: str) -> DataFrame:
    archives = inputs.read_input(spark, tables_dir, inputs.ARCHIVES)
    members = arc.extract_archives(archives, landing_root(spark))
    store = TableStore(spark)
    meta = store.replace("archive_members", members, origin={"source_table": inputs.ARCHIVES})
    return store.version(meta)


# -- jobs over a tables folder ------------------------------------------------------


def run_extract_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack every stored archive and list its members (one error row if quarantined)."""
    listed = F.col("member_name").isNotNull() | F.col("error").isNotNull()
    return _extracted(spark, tables_dir).where(listed).select(*MEMBER_COLUMNS)


def run_archive_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    archives = inputs.read_input(spark, tables_dir, inputs.ARCHIVES)
    return arc.archive_manifest(_extracted(spark, tables_dir), archives)


def run_load_species_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_species_csv(TableStore(spark), _extracted(spark, tables_dir))


def run_load_sites_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_sites_csv(TableStore(spark), _extracted(spark, tables_dir))


def run_combine_checklist_csvs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combine_checklist_csvs(TableStore(spark), _extracted(spark, tables_dir))


def run_load_checklists_with_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_checklists_with_schema(TableStore(spark), _extracted(spark, tables_dir))


def run_compare_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The models' input tables loaded from archives, compared with the Parquet tables."""
    store, members = TableStore(spark), _extracted(spark, tables_dir)
    return compare_loads(store, {
        "species": (load_species_csv(store, members), inputs.read_input(spark, tables_dir, inputs.SPECIES)),
        "sites": (load_sites_csv(store, members), inputs.read_input(spark, tables_dir, inputs.SITES)),
        "birds": (combine_checklist_csvs(store, members), read_birds(spark, tables_dir)),
    })


def run_replicate_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replicate(TableStore(spark), inputs.read_input(spark, tables_dir, inputs.TICKETS), inputs.TICKETS)


def run_replicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replicate(TableStore(spark), inputs.read_input(spark, tables_dir, inputs.EVENTS), inputs.EVENTS)


def run_replicate_in_key_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    sources = {table: inputs.read_input(spark, tables_dir, table) for table in REPLICATED}
    return replicate_in_key_ranges(TableStore(spark), sources)


def run_copy_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = TableStore(spark)
    run_replicate_tickets(spark, tables_dir)
    return store.version(store.copy("public_tickets", "tickets"))


def run_copy_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = TableStore(spark)
    run_replicate_events(spark, tables_dir)
    return store.version(store.copy("public_events", "events"))


def run_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and size of every input table, read where it lies."""
    tables = {name: inputs.read_input(spark, tables_dir, name) for name in inputs.ALL_INPUTS}
    return TableStore(spark).profile_files(tables)


def build_models(store: TableStore) -> DataFrame:
    """Build and publish all_birds, daily_tickets and top_birds_by_year from store tables.

    all_birds is written once as a table; top_birds_by_year reads that table, so the
    joins are not repeated.  Returns each model's name and row count.
    """
    spark = store.spark
    store.replace(
        "all_birds",
        all_birds(store.table("birds"), store.table("sites"), store.table("species")),
        origin={"source_tables": "birds,sites,species"},
    )
    birds = store.table("all_birds")
    birds.createOrReplaceTempView("all_birds_model")
    tickets_model = daily_tickets(store.table("tickets"))
    store.replace("daily_tickets", tickets_model, origin={"source_tables": "tickets"})
    store.replace("top_birds_by_year", top_birds_by_year(birds), origin={"source_tables": "all_birds"})
    return store.profile(["all_birds", "daily_tickets", "top_birds_by_year"]).select(
        F.col("table_name").alias("model"), "num_rows"
    )


def run_build_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the input tables under the model's source names, then build the models."""
    store = TableStore(spark)
    store.replace(
        "birds",
        combine_checklists(
            inputs.read_input(spark, tables_dir, inputs.CHECKLISTS_A),
            inputs.read_input(spark, tables_dir, inputs.CHECKLISTS_B),
        ),
        origin={"num_source_tables": "2"},
    )
    store.replace("sites", inputs.read_input(spark, tables_dir, inputs.SITES), origin={"source": inputs.SITES})
    store.replace("species", inputs.read_input(spark, tables_dir, inputs.SPECIES), origin={"source": inputs.SPECIES})
    run_copy_tickets(spark, tables_dir)
    return build_models(store)


# The tables that a full rebuild leaves for its users.
REBUILT_TABLES = (
    "species", "sites", "birds", "public_tickets", "public_events", "tickets", "events",
    "all_birds", "daily_tickets", "top_birds_by_year",
)


def rebuild_report(log: DataFrame) -> DataFrame:
    """One row per table that a rebuild wrote, from its load log: size and what it was made from."""
    origins = [
        F.try_element_at("origin", F.lit(key))
        for key in ("csv_file_paths", "source_table", "source", "source_tables")
    ]
    sources = F.split(F.coalesce(*origins), ",")
    made_from = F.concat(F.lit("Rebuilt from "), F.size(sources), F.lit(" source(s)"))
    return log.where(F.col("table_name").isin(*REBUILT_TABLES)).select(
        "table_name",
        "num_rows",
        "column_count",
        "database_name",
        "schema_name",
        "estimated_size",
        F.coalesce("description", made_from).alias("description"),
        sources.alias("sources"),
    )


def materialize_all(
    spark: SparkSession,
    archive_list: DataFrame,
    tickets_source: DataFrame,
    events_source: DataFrame,
    store: TableStore | None = None,
) -> DataFrame:
    """Every job in dependency order, from fetching archives to the models.

    ``archive_list`` has (archive_name, source_url, description, modified_at); the
    sources stand for the operational tickets and events tables.  Returns the load
    log of this run.
    """
    store = store or TableStore(spark)
    landing = landing_root(spark)
    fetched = arc.fetch_archives(archive_list, f"{landing}/fetched")
    store.replace("fetched_archives", fetched, origin={"step": "fetch"})
    with_time = store.table("fetched_archives").join(
        archive_list.select("source_url", "archive_name", "description", "modified_at").distinct(),
        ["archive_name", "source_url", "description"],
    )
    members = arc.extract_archives(with_time, f"{landing}/members")
    store.replace("archive_members", members, origin={"step": "extract"})
    members = store.table("archive_members")
    load_species_csv(store, members)
    load_sites_csv(store, members)
    combine_checklist_csvs(store, members)
    full_refresh(store, tickets_source, target_name("public", "tickets"), "public.tickets")
    full_refresh(store, events_source, target_name("public", "events"), "public.events")
    store.copy("public_tickets", "tickets")
    store.copy("public_events", "events")
    build_models(store)
    return store.load_log(own_loads=True)
