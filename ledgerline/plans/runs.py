"""Warehouse runs: ingest a landing batch, load staging into quarantine and fact.

- ``ingest_file``: convert one batch, gate it against staging, quarantine the
  rejected rows and upsert the accepted ones (strictly newer versions win).
- ``load_warehouse``: validate all of staging, append new error pairs to
  quarantine, then upsert valid rows into the month-partitioned fact table.
- ``daily_run``: ingest the newest batch, then load.
- ``backfill``: apply every batch in name order, each as ingest then load,
  recording each file so a stopped backlog resumes where it left off.
- ``rebuild_staging``: replay every batch into an empty staging table.

Every step is idempotent: a rerun with the same inputs changes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.functions.convert import conform_types
from ledgerline.operators import quality
from ledgerline.operators.gate import GateRejected, gate_classified
from ledgerline.operators.incremental import IGNORE, INSERT, UPDATE, classify_changes, label_changes
from ledgerline.operators.merge import newer_than_stored, quarantine_additions
from ledgerline.operators.replay import versions_before
from ledgerline.schema import CANONICAL_HEADER, QUARANTINE_SCHEMA, TXN_COLUMNS
from ledgerline.session import at_once, written
from ledgerline.sources.landing import HeaderMismatch, Landing, latest_file
from ledgerline.sources.tables import COUNTS_SCHEMA, FACT_KEYS, POSITION, RUNS_SCHEMA, WITHDRAWN, Warehouse

log = logging.getLogger(__name__)

APPLIED, SKIPPED_HEADER = "applied", "skipped: header"

#: Which step of a file's run refused a row: 0 for the ingest, 1 for the load after it.
STEP = "run_step"


def without_withdrawn(wh: Warehouse, landing: Landing) -> Landing:
    """``landing`` without the files that were withdrawn from ``wh``."""
    names = sorted(wh.withdrawn_files())
    if not names:
        return landing
    return Landing(landing.files.where(~F.col("file_name").isin(names)), landing.rows.where(~F.col("batch_file").isin(names)))


def _header_of(landing: Landing, name: str) -> str | None:
    row = landing.files.where(F.col("file_name") == name).select("header").first()
    if row is None:
        raise FileNotFoundError(f"no landing file named {name}")
    return row[0]


def check_header(landing: Landing, name: str) -> None:
    """HeaderMismatch unless the batch's header is the seven columns in canonical order."""
    header = _header_of(landing, name)
    if header != CANONICAL_HEADER:
        raise HeaderMismatch(f"{name}: header {header!r} is not {CANONICAL_HEADER!r}")


def ingest_rows(
    wh: Warehouse,
    landing: Landing,
    name: str,
    as_of,
    strict: bool = False,
    header: str | None = None,
    resumes: bool = False,
) -> tuple[dict, DataFrame]:
    """Bring one landing batch into staging; returns its change counts and its gated rows.

    The gated rows are cached for the caller, who releases them.  With
    ``resumes``, counts are stored before staging changes, and a batch that is
    applied again after a stop keeps those of its first attempt.

    Only the change labels depend on staging's current files, so only they are
    checkpointed before the upsert; their counts are observed on the way, and
    staging is narrowed to the batch's ids where it is read.
    The accepted rows (new or strictly newer, passing the gate, one per id)
    are exactly the staging rows this batch changed.
    """
    if header is None:
        check_header(landing, name)
    elif header != CANONICAL_HEADER:
        raise HeaderMismatch(f"{name}: header {header!r} is not {CANONICAL_HEADER!r}")
    conformed = conform_types(landing.of_file(name))
    stored = wh.staging().join(conformed.select("transaction_id"), "transaction_id", "left_semi")
    seen = Observation()
    labels = [F.count_if(F.col("change") == c).alias(c) for c in (INSERT, UPDATE, IGNORE)]
    classified = classify_changes(conformed, stored).observe(seen, *labels).checkpoint(eager=True)
    counts = {change: n for change, n in seen.get.items() if n}
    if resumes:
        counts = wh.first_counts(name, counts)
    # The gate depends only on the checkpointed labels and the batch itself, so a
    # lost cached block recomputes to the same rows even after staging changes.
    gated = gate_classified(classified, conformed.where(F.col("malformed"))).persist()
    errors = gated.where(F.col("error_message").isNotNull()).select(*TXN_COLUMNS, "error_message")
    if strict and not errors.isEmpty():
        gated.unpersist()
        raise GateRejected(f"{name}: rows fail staging constraints")
    wh.append_quarantine(quarantine_additions(errors, wh.quarantine(), as_of))
    wh.merge_staging(accepted_rows(gated), newer=True)
    return counts, gated


def accepted_rows(gated: DataFrame) -> DataFrame:
    """The rows of a gated batch that staging takes."""
    return gated.where(F.col("error_message").isNull()).select(*TXN_COLUMNS)


def ingest_file(wh: Warehouse, landing: Landing, name: str, as_of, strict: bool = False) -> dict:
    """Bring one landing batch into staging; returns its insert / update / ignore counts."""
    counts, gated = ingest_rows(wh, landing, name, as_of, strict)
    gated.unpersist()
    return counts


def validate(wh: Warehouse, catalog: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """All of staging annotated with its rule failures (schema checked first)."""
    return quality.annotate(wh.staging(), catalog, marks)


def load_quarantine(wh: Warehouse, annotated: DataFrame, as_of) -> int:
    return wh.append_quarantine(quarantine_additions(quality.error_rows(annotated), wh.quarantine(), as_of))


def load_fact(wh: Warehouse, annotated: DataFrame) -> int:
    return wh.merge_fact(quality.valid_rows(annotated))


def load_annotated(wh: Warehouse, annotated: DataFrame, as_of) -> dict:
    """Write new error pairs to quarantine, then upsert valid rows into fact.

    Quarantine is written before fact, as two separate commits; if the fact
    write fails, rerunning the load adds no quarantine pair twice and
    completes fact.  The annotated rows are persisted once for both writes
    (their inputs do not change during a load, so a lost block recomputes to
    the same rows).
    """
    annotated = annotated.persist()
    try:
        added = load_quarantine(wh, annotated, as_of)
        months = load_fact(wh, annotated)
    finally:
        annotated.unpersist()
    return {"quarantined": added, "fact_months": months}


def load_warehouse(wh: Warehouse, catalog: DataFrame, as_of, marks: DataFrame | None = None) -> dict:
    """Validate all of staging, write new error pairs to quarantine, then upsert fact."""
    return load_annotated(wh, validate(wh, catalog, marks), as_of)


def daily_run(wh: Warehouse, landing: Landing, catalog: DataFrame, as_of) -> dict:
    """Ingest the newest batch by name, then load; a bad header stops before any write."""
    landing = without_withdrawn(wh, landing)
    name = latest_file(landing.files)
    counts = {}
    if name is not None:
        counts = ingest_file(wh, landing, name, as_of)
    loaded = load_warehouse(wh, catalog, as_of)
    return {"file": name, **counts, **loaded}


def file_names(landing: Landing) -> list[tuple[str, str]]:
    """(file name, header) of every batch, in name order.  Only names reach the driver."""
    return sorted((r[0], r[1]) for r in landing.files.select("file_name", "header").collect())


class LoadState:
    """Whether the warehouse is settled against a catalog: fully loaded since its last change.

    Staging holds one row per id and every rule judges a row alone, so once a
    full load has run, a later load with an unchanged catalog can only find new
    errors or newer valid versions among the rows changed since.  The state
    lives in memory: a restarted process starts unsettled and loads in full.
    """

    def __init__(self):
        self.settled_for = None

    def load(
        self, wh: Warehouse, catalog: DataFrame, changed: DataFrame, as_of, prepared: tuple | None = None
    ) -> dict:
        """Load after an ingest: only ``changed`` rows when settled, else all of staging.

        ``prepared`` is ``(fingerprint, marks)`` of the catalog when the caller
        has them already (see ``snapshot_catalog``).
        """
        fingerprint, marks = prepared or (quality.catalog_fingerprint(catalog), quality.product_marks(catalog))
        if fingerprint == self.settled_for:
            result = load_annotated(wh, quality.annotate(changed, catalog, marks, unique=True), as_of)
        else:
            result = load_warehouse(wh, catalog, as_of, marks)
        self.settled_for = fingerprint
        return result


def snapshot_catalog(catalog: DataFrame) -> tuple[DataFrame, tuple]:
    """The catalog's known ids as read now, with their fingerprint and broadcast decision.

    A backlog validates every file against this one snapshot, so the catalog
    is read once per call instead of once per file.
    """
    known = quality.known_products(catalog).checkpoint(eager=True)
    return known, (quality.catalog_fingerprint(known), quality.product_marks(known))


def apply_files(
    wh: Warehouse,
    landing: Landing,
    catalog: DataFrame | None,
    as_of,
    names: list[tuple[str, str]] | None = None,
    state: LoadState | None = None,
    resumes: bool = True,
) -> list[str]:
    """Apply batches one at a time in name order, skipping files already recorded.

    Each batch is ingested and, when a catalog is given, followed by a load
    (see ``LoadState``); the tables are written after each file and the file
    is then recorded in the run log.  A batch with a bad header is recorded as
    skipped.  A stop between the writes and the record reapplies the file,
    which changes nothing because every step is idempotent.

    What several files change is worked out together (see ``apply_backlog``),
    and only the writes are made file by file.
    A warehouse that is given up after a stop needs no such writes (``resumes``
    false) and takes the rows of these files together.
    """
    done = wh.applied_files()
    state = state or LoadState()
    todo = [(n, h) for n, h in (names if names is not None else file_names(landing)) if n not in done]
    if catalog is not None and todo:
        catalog, prepared = snapshot_catalog(catalog)
    if len(todo) > 1:
        fingerprint, marks = prepared if catalog is not None else (None, None)
        loaded = state.settled_for == fingerprint
        state.settled_for = None  # a stop between the writes leaves rows to load
        applied = apply_backlog(wh, landing, catalog, as_of, todo, marks, loaded, resumes)
        state.settled_for = fingerprint if loaded or applied else None
        return applied
    applied = []
    for name, header in todo:
        if header != CANONICAL_HEADER:
            log.warning("skipping %s: header %r", name, header)
            wh.record_run(name, SKIPPED_HEADER)
            continue
        counts, gated = ingest_rows(wh, landing, name, as_of, header=header, resumes=True)
        if catalog is not None:
            state.load(wh, catalog, accepted_rows(gated), as_of, prepared)
        gated.unpersist()
        wh.record_run(name, APPLIED, counts)
        applied.append(name)
    return applied


def apply_backlog(
    wh: Warehouse,
    landing: Landing,
    catalog: DataFrame | None,
    as_of,
    todo: list[tuple[str, str]],
    marks: DataFrame | None,
    loaded: bool = True,
    resumes: bool = True,
) -> list[str]:
    """Apply several batches in the order of ``todo``, with the results of applying one after the other.

    The changes of all files are worked out by the same jobs: each row is
    judged by the version that staging holds when its file's turn comes.  They
    are written apart by file and then added to the tables one file at a time,
    each followed by its entry in the run log.  Unless everything in staging has
    been ``loaded`` before, the load after the first file takes all of it.  For
    ``resumes``, see ``apply_files``.
    """
    spark, at = wh.spark, (POSITION,)
    # Files are counted from the first one that finds staging loaded.
    unloaded = 0 if loaded else 1 + next((i for i, (_, header) in enumerate(todo) if header == CANONICAL_HEADER), -1)
    placed = [(i, name, header) for i, (name, header) in enumerate(todo, -unloaded)]
    good = [(i, name) for i, name, header in placed if header == CANONICAL_HEADER]
    places = F.broadcast(spark.createDataFrame(good, f"{POSITION} int, batch_file string"))
    landed = landing.rows.join(places.select("batch_file"), "batch_file", "left_semi")
    rows = written(conform_types(landed).join(places, "batch_file"), "conformed")
    whole = rows.where(~F.col("malformed"))
    before = versions_before(whole, wh.staging(), POSITION)
    labelled = written(label_changes(whole.join(before, ["transaction_id", POSITION], "left")), "labelled")
    gated = written(gate_classified(labelled, rows.where("malformed")).join(places, "batch_file"), "gated")
    accepted = gated.where("error_message is null").select(*at, *TXN_COLUMNS)
    errors = gated.where("error_message is not null").select(*at, F.lit(0).alias(STEP), *TXN_COLUMNS, "error_message")
    frames = {"staging_changes": accepted}
    if catalog is not None:
        annotated = quality.annotate(accepted, catalog, marks, unique=True, keep=at)
        if good and not loaded:
            first = good[0][0]
            replaced = accepted.where(F.col(POSITION) == first).select("transaction_id")
            kept = wh.staging().join(replaced, "transaction_id", "left_anti")
            stored = quality.annotate(kept, catalog, marks).withColumn(POSITION, F.lit(first))
            annotated = annotated.unionByName(stored)
        errors = errors.unionByName(quality.error_rows(annotated, at).withColumn(STEP, F.lit(1)))
        frames["fact_changes"] = newer_than_stored(quality.valid_rows(annotated, at), wh.fact(), FACT_KEYS)
    added = quarantine_additions(errors, wh.quarantine(), as_of, (*at, STEP))
    frames["quarantine"] = added.select(*at, *QUARANTINE_SCHEMA.fieldNames())
    frames |= _log_entries(wh, labelled, placed)

    if not resumes:
        wh.add_together(frames)
        return [name for _, name in good]
    folder = wh.write_by_file(frames)
    for i, name, header in placed:
        if header != CANONICAL_HEADER:
            log.warning("skipping %s: header %r", name, header)
        wh.add_file(folder, i)
    at_once(spark, wh.compact_many_changes, wh.compact_fact)
    return [name for _, name in good]


def _log_entries(wh: Warehouse, labelled: DataFrame, placed: list[tuple[int, str, str]]) -> dict[str, DataFrame]:
    """Change counts and run log of the files of a backlog; counts of an earlier attempt stay.

    Only file names and their counts reach the driver.
    """
    fresh, stored = {}, {}
    for r in labelled.groupBy("batch_file", "change").count().collect():
        fresh.setdefault(r["batch_file"], {})[r["change"]] = r["count"]
    for r in wh.counts().collect():
        stored.setdefault(r["file_name"], {})[r["change"]] = r["n"]
    counts, entries = [], []
    for i, name, header in placed:
        if header != CANONICAL_HEADER:
            entries.append((i, name, SKIPPED_HEADER, 0, 0, 0, None))
            continue
        if name not in stored:
            counts += [(i, name, change, n) for change, n in fresh.get(name, {None: 0}).items()]
        found = stored.get(name, fresh.get(name, {}))
        entries.append((i, name, APPLIED, *(found.get(c, 0) for c in (INSERT, UPDATE, IGNORE)), None))

    def frame(rows: list[tuple], schema) -> DataFrame:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
        return wh.spark.createDataFrame(rows, f"{POSITION} int, {columns}")

    return {"counts": frame(counts, COUNTS_SCHEMA), "runs": frame(entries, RUNS_SCHEMA)}


def backfill(
    wh: Warehouse, landing: Landing, catalog: DataFrame, as_of, state: LoadState | None = None
) -> list[str]:
    """Catch up on a backlog: every batch in name order, each as ingest then load."""
    return apply_files(wh, landing, catalog, as_of, state=state)


def rebuild_staging(wh: Warehouse, landing: Landing, as_of) -> list[str]:
    """Replay every batch into the (empty) staging of ``wh``; gated rows are quarantined."""
    return apply_files(wh, landing, None, as_of)
