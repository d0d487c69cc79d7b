"""Loading normalized batches into the serving tables.

``decide`` gives every batch row an outcome before anything is written:
'null_key', 'already_loaded' (or 'skipped' when known keys are tolerated),
'null_name', then for songs 'missing_album' and 'missing_artist' against the
serving parents plus the parents this batch loads.  Parents are decided
before children.  Each decision is a left join with a key table, and the
decided tables are written to the shared folder once, so the rows written and
the rows reported are the same rows even if an executor is lost.

``load`` then appends loaded rows parent-first and keeps rejected rows with
their reason in a quarantine table.  It records where the decisions lie and
each write that is done, so a load stopped at any point is completed by
running it again: the decisions stay as they were, and rows that the stopped
run had written already are not written twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tracklake import model, workspace
from tracklake.operators import runs as R
from tracklake.operators.entries import explode_items
from tracklake.plans import normalize
from tracklake.plans.runs import fetch_and_land
from tracklake.sources import serving as store
from tracklake.sources.documents import read_raw_layer, require_valid
from tracklake.sources.tables import read_known, read_landed, read_pages


@dataclass(frozen=True)
class Serving:
    """A serving namespace and the folder holding its tables, load records and quarantine."""

    namespace: str
    folder: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return store.serving_table(spark, self.namespace, name)


def open_serving(spark: SparkSession, folder: str, namespace: str, seed: dict[str, DataFrame] | None = None) -> Serving:
    """Create the serving tables if absent; ``seed`` bootstraps the tables this call
    creates with rows already loaded elsewhere (for example by an earlier system)."""
    created = store.create_serving_tables(spark, namespace, f"{folder}/tables")
    s = Serving(namespace, folder)
    if seed:
        workspace.run_together(*[(lambda n=name: store.append(seed[n], namespace, n)) for name in created])
    return s


def known_seed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {spec.name: read_known(spark, root, spec.name) for spec in model.SERVING_TABLES}


def _decide_table(
    spark: SparkSession,
    spec: model.TableSpec,
    rows: DataFrame,
    serving: Serving,
    decided: dict[str, DataFrame],
    skip_known: bool,
    folder: str,
) -> DataFrame:
    key, name = spec.key, spec.name_column
    rows = rows.join(store.keys_of(serving.table(spark, spec.name), key, "_loaded"), key, "left")
    reason = F.when(F.col(key).isNull(), "null_key")
    if not skip_known:
        reason = reason.when(F.col("_loaded"), "already_loaded")
    reason = reason.when(F.col(name).isNull() & F.col("_loaded").isNull(), "null_name")
    for column, parent in spec.references:
        pkey = model.TABLES_BY_NAME[parent].key
        parents = serving.table(spark, parent).select(pkey)
        if parent in decided:
            parents = parents.unionByName(decided[parent].where("outcome = 'loaded'").select(pkey))
        flag = f"_has_{column}"
        rows = rows.join(store.keys_of(parents.withColumnRenamed(pkey, column), column, flag), column, "left")
        reason = reason.when(
            F.col(column).isNotNull() & F.col(flag).isNull() & F.col("_loaded").isNull(), f"missing_{parent}"
        )
    outcome = F.when(F.col("_reason").isNotNull(), "rejected")
    if skip_known:
        outcome = outcome.when(F.col("_loaded"), "skipped")
    outcome = outcome.otherwise("loaded")
    rows = rows.withColumn("_reason", reason).withColumn("outcome", outcome)
    rows = rows.select(
        *spec.column_names, "outcome", F.when(F.col("outcome") == "rejected", F.col("_reason")).alias("reason")
    )
    rows.write.parquet(f"{folder}/{spec.name}")
    return _read_decisions(spark, spec, folder)


def _read_decisions(spark: SparkSession, spec: model.TableSpec, folder: str) -> DataFrame:
    return spark.read.schema(f"{spec.ddl()}, outcome string, reason string").parquet(f"{folder}/{spec.name}")


def decide(
    spark: SparkSession,
    batch: dict[str, DataFrame],
    serving: Serving,
    folder: str,
    skip_known: bool = False,
) -> dict[str, DataFrame]:
    """Outcome and reason of every batch row, written to ``folder``, which must be new.

    Tables without references (artists, albums) are decided together; a
    table with references is decided after its parents, against the serving
    parents plus the parent rows this batch loads.
    """
    decided: dict[str, DataFrame] = {}
    roots = [s for s in model.SERVING_TABLES if not s.references]
    results = workspace.run_together(
        *[(lambda s=s: _decide_table(spark, s, batch[s.name], serving, decided, skip_known, folder)) for s in roots]
    )
    decided.update({s.name: r for s, r in zip(roots, results)})
    for spec in model.SERVING_TABLES:
        if spec.references:
            decided[spec.name] = _decide_table(spark, spec, batch[spec.name], serving, decided, skip_known, folder)
    return decided


def report(decided: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_key, outcome, reason) for every decided batch row."""
    parts = [
        df.select(F.lit(name).alias("table_name"), F.col(model.TABLES_BY_NAME[name].key).alias("row_key"), "outcome", "reason")
        for name, df in decided.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def finished_steps(spark: SparkSession, serving: Serving, batch_id: str) -> dict[str, str]:
    """Steps of loading ``batch_id`` that are done: 'decided' with the decisions' folder, 'quarantine', and tables."""
    try:
        steps = spark.read.schema("step string, folder string").json(f"{serving.folder}/loads/{batch_id}")
    except AnalysisException:
        return {}
    return {row["step"]: row["folder"] for row in steps.collect()}


def _finish_step(spark: SparkSession, serving: Serving, batch_id: str, step: str, folder: str = "") -> None:
    done = spark.createDataFrame([(step, folder)], "step string, folder string").coalesce(1)
    done.write.mode("append").json(f"{serving.folder}/loads/{batch_id}")


def quarantined(spark: SparkSession, serving: Serving) -> DataFrame:
    """Rejected rows of all loads, as JSON, with the reason."""
    schema = "row_key string, row string, reason string, batch_id string, table_name string"
    return spark.read.schema(schema).parquet(f"{serving.folder}/quarantine")


def _quarantine(spark: SparkSession, serving: Serving, batch_id: str, decided: dict[str, DataFrame], resumed: bool) -> None:
    parts = [
        df.where("outcome = 'rejected'").select(
            F.col(model.TABLES_BY_NAME[name].key).alias("row_key"),
            F.to_json(F.struct(*model.TABLES_BY_NAME[name].column_names)).alias("row"),
            "reason",
            F.lit(batch_id).alias("batch_id"),
            F.lit(name).alias("table_name"),
        )
        for name, df in decided.items()
    ]
    rejected = parts[0]
    for part in parts[1:]:
        rejected = rejected.unionByName(part)
    if resumed:
        try:
            before = workspace.materialize(quarantined(spark, serving).where(F.col("batch_id") == batch_id))
            rejected = rejected.exceptAll(before)
        except AnalysisException:
            pass  # Nothing was ever rejected here.
    rejected.write.mode("append").partitionBy("batch_id", "table_name").parquet(f"{serving.folder}/quarantine")


def load(
    spark: SparkSession,
    batch: dict[str, DataFrame],
    serving: Serving,
    batch_id: str,
    strict: bool = False,
    skip_known: bool = False,
    tables: list[str] | None = None,
) -> DataFrame:
    """Check and append a normalized batch, parents before children.

    A load that stopped, at whatever point, is completed by calling this again
    with its ``batch_id``: the first decisions hold, and only what is missing
    is written.  ``tables`` limits the tables that this call appends to.  With
    ``strict`` any rejected row fails the run before anything is written.
    Write errors propagate.  One load may run on a serving folder at a time.
    Returns the decisions on the whole batch.
    """
    done = finished_steps(spark, serving, batch_id)
    resumed = "decided" in done
    if resumed:
        decided = {spec.name: _read_decisions(spark, spec, done["decided"]) for spec in model.SERVING_TABLES}
    else:
        folder = f"{serving.folder}/decisions/{uuid.uuid4().hex}"
        decided = decide(spark, batch, serving, folder, skip_known)
    if strict:
        bad = report(decided).where("outcome = 'rejected'").limit(1).collect()
        if bad:
            raise ValueError(f"batch {batch_id} breaks {bad[0]['reason']} on {bad[0]['table_name']} {bad[0]['row_key']}")
    if not resumed:
        _finish_step(spark, serving, batch_id, "decided", folder)
    if "quarantine" not in done:
        _quarantine(spark, serving, batch_id, decided, resumed)
        _finish_step(spark, serving, batch_id, "quarantine")
    for spec in model.SERVING_TABLES:
        if spec.name in done or (tables and spec.name not in tables):
            continue
        rows = decided[spec.name].where("outcome = 'loaded'")
        if resumed:
            # No loaded key was served when it was decided, so those served now are from the stopped run.
            rows = workspace.materialize(rows.join(serving.table(spark, spec.name).select(spec.key), spec.key, "left_anti"))
        store.append(rows, serving.namespace, spec.name)
        _finish_step(spark, serving, batch_id, spec.name)
    return report(decided)


def final_state(spark: SparkSession, serving: Serving, known: dict[str, DataFrame]) -> DataFrame:
    """Every serving key tagged 'known' (there before) or 'batch' (appended since)."""
    parts = []
    for spec in model.SERVING_TABLES:
        before = store.keys_of(known[spec.name], spec.key, "_known")
        rows = serving.table(spark, spec.name).select(spec.key).join(before, spec.key, "left")
        parts.append(
            rows.select(
                F.lit(spec.name).alias("table_name"),
                F.col(spec.key).alias("row_key"),
                F.when(F.col("_known"), "known").otherwise("batch").alias("source"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def namespace_for(folder: str) -> str:
    """A catalog namespace name of its own for the serving tables under ``folder``."""
    return "serving_" + folder.rsplit("/", 1)[-1][:12]


def landed_batch(spark: SparkSession, root: str, folder: str) -> dict[str, DataFrame]:
    """The normalized tables of the valid landed documents, written under ``folder``."""
    scanned = normalize.json_scan_documents(read_landed(spark, root))
    scanned.where("valid").write.parquet(f"{folder}/scanned")
    paths = normalize.write_tables(normalize.document_tables(spark, f"{folder}/scanned"), f"{folder}/batch")
    return normalize.read_tables(spark, paths)


# ---------------------------------------------------------------------------
# Jobs


def create_serving_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the serving namespace and tables (bootstrapped with the loaded rows),
    create them again to show nothing changes, and describe their columns."""
    folder = workspace.new_folder(spark, "serving")
    ns = namespace_for(folder)
    open_serving(spark, folder, ns, known_seed(spark, root))
    open_serving(spark, folder, ns)
    return store.describe_serving_tables(spark, ns)


def _load_job(spark: SparkSession, root: str, skip_known: bool) -> DataFrame:
    folder = workspace.new_folder(spark, "load")
    serving = open_serving(spark, folder, namespace_for(folder), known_seed(spark, root))
    batch = landed_batch(spark, root, folder)
    return load(spark, batch, serving, "landed", skip_known=skip_known)


def load_serving_tables(spark: SparkSession, root: str) -> DataFrame:
    """Check and append the normalized landed batch; report each row's outcome."""
    return _load_job(spark, root, skip_known=False)


def rerun_load_skip_known(spark: SparkSession, root: str) -> DataFrame:
    """Load the batch, silently skipping keys already served."""
    return _load_job(spark, root, skip_known=True)


def resume_interrupted_load(spark: SparkSession, root: str) -> DataFrame:
    """A load stopped after appending artists, then resumed; the final serving state."""
    folder = workspace.new_folder(spark, "resume")
    known = known_seed(spark, root)
    serving = open_serving(spark, folder, namespace_for(folder), known)
    batch = landed_batch(spark, root, folder)
    load(spark, batch, serving, "landed", tables=["artist"])
    load(spark, batch, serving, "landed")
    return final_state(spark, serving, known)


def upsert_serving_songs(spark: SparkSession, root: str) -> DataFrame:
    """Merge each song's newest fetched values into the serving songs table.

    Songs only served keep their row ('kept'); others take their newest entry's
    values, 'inserted' when new, 'updated' when any value changed.  The table
    is rewritten to a fresh folder and swapped in with one catalog change.
    """
    spec = model.SONG_TABLE
    folder = workspace.new_folder(spark, "upsert")
    serving = open_serving(spark, folder, namespace_for(folder), known_seed(spark, root))
    newest = normalize.songs_from_pages(spark, root)
    current = serving.table(spark, "song")
    values = spec.column_names[1:]
    old = current.select("song_id", F.struct(*values).alias("o"))
    new = newest.select("song_id", F.struct(*values).alias("n"))
    merged = old.join(new, "song_id", "full_outer").select(
        "song_id",
        F.coalesce("n", "o").alias("v"),
        F.when(F.col("n").isNull(), "kept")
        .when(F.col("o").isNull(), "inserted")
        .when(F.col("o").eqNullSafe(F.col("n")), "kept")
        .otherwise("updated")
        .alias("action"),
    ).select("song_id", *[F.col(f"v.{c}").alias(c) for c in values], "action")
    merged = workspace.materialize(merged)
    store.replace_rows(merged, serving.namespace, "song", f"{folder}/versions")
    return merged


def current_ids(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, row_key) of every artist, album and song that a playlist holds now.

    A playlist counts with its latest complete run, or with all its pages if no
    run is complete.
    """
    latest, chosen = R.complete_run_pages(spark, root, latest_only=True)
    whole = read_pages(spark, root, ["page_uid", "playlist_id"]).join(latest, "playlist_id", "left_anti")
    kept = workspace.keep_keys(
        read_pages(spark, root, ["page_uid", "items.track.id", "items.track.album.id", "items.track.artists.id"]),
        chosen.select("page_uid").unionByName(whole.select("page_uid")), "page_uid", read_pages(spark, root, ["page_uid"]),
    )
    track = F.col("item.track")
    one = lambda name, key: F.struct(F.lit(name).alias("table_name"), key.alias("row_key"))
    artists = F.transform(F.coalesce(track["artists"]["id"], F.array().cast("array<string>")), lambda key: one("artist", key))
    keys = F.concat(F.array(one("song", track["id"]), one("album", track["album"]["id"])), artists)
    return explode_items(kept, []).select(F.explode(keys).alias("k")).select("k.*").where("row_key IS NOT NULL").distinct()


def prune(spark: SparkSession, serving: Serving, current: DataFrame) -> DataFrame:
    """Delete served rows that are neither in ``current`` (table_name, row_key) nor referred to by a song that stays.

    Songs go first and what they refer to last, each table in one catalog
    change, so every reference holds at any moment; a stopped run is completed
    by running it again.  Returns all former keys with ``kept``.
    """
    wanted = {s.name: current.where(F.col("table_name") == s.name).select(F.col("row_key").alias(s.key)) for s in model.SERVING_TABLES}
    decided = {}
    for spec in reversed(model.SERVING_TABLES):
        keys = wanted[spec.name]
        for child in model.SERVING_TABLES:
            for column, parent in child.references:
                if parent == spec.name:
                    keys = keys.unionByName(decided[child.name].where("kept").select(F.col(column).alias(spec.key)))
        rows = serving.table(spark, spec.name).join(store.keys_of(keys, spec.key, "kept"), spec.key, "left")
        decided[spec.name] = workspace.materialize(rows.withColumn("kept", F.col("kept").isNotNull()))
    for spec in reversed(model.SERVING_TABLES):
        store.replace_rows(decided[spec.name].where("kept"), serving.namespace, spec.name, f"{serving.folder}/versions")
    parts = [df.select(F.lit(name).alias("table_name"), F.col(model.TABLES_BY_NAME[name].key).alias("row_key"), "kept") for name, df in decided.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def prune_serving_tables(spark: SparkSession, root: str) -> DataFrame:
    """Delete served songs, albums and artists that no playlist holds any more."""
    folder = workspace.new_folder(spark, "prune")
    serving = open_serving(spark, folder, namespace_for(folder), known_seed(spark, root))
    return prune(spark, serving, workspace.materialize(current_ids(spark, root)))


def playlist_etl_run(spark: SparkSession, root: str) -> DataFrame:
    """End to end: links in, fetch runs assembled and landed, normalized, checked and loaded.

    Each stage starts only after the previous one wrote its output.  Rejected
    rows go to quarantine.  Returns the final serving state.
    """

    folder = workspace.new_folder(spark, "etl")
    raw = f"{folder}/raw"
    _, failed = fetch_and_land(spark, root, raw, report=False)
    failed.write.parquet(f"{folder}/unassembled_runs")
    # Each landed line starts with its run id, which serves as the document id.
    run_id = F.regexp_extract(F.substring("body", 1, 64), r'^\{"run_id":(-?\d+)', 1).try_cast("bigint")
    landed = read_raw_layer(spark, raw).select(
        run_id.alias("doc_uid"), "path", F.lit(None).cast("timestamp").alias("landed_at"), "body"
    )
    scanned = normalize.json_scan_documents(landed)
    scanned.write.parquet(f"{folder}/scanned")
    scanned = spark.read.parquet(f"{folder}/scanned")
    require_valid(scanned)
    paths = normalize.write_tables(normalize.document_tables(spark, f"{folder}/scanned"), f"{folder}/processed")
    batch = normalize.read_tables(spark, paths)
    known = known_seed(spark, root)
    serving = open_serving(spark, folder, namespace_for(folder), known)
    load(spark, batch, serving, "etl")
    return final_state(spark, serving, known)


# ---------------------------------------------------------------------------
# Incremental normalizing


# One committed increment: its number, the last (landed_at, doc_uid) it covered, its tables.
COMMIT = "seq long, mark_at timestamp, mark_uid bigint, version string"
# JSON keeps milliseconds only, unless told otherwise.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _commits(spark: SparkSession, state: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT).option("timestampFormat", MICROSECONDS).json(f"{state}/commits/*")
    except AnalysisException:
        return None


def last_commit(spark: SparkSession, state: str):
    """(seq, mark_at, mark_uid, version) of the last successful batch, or None."""
    commits = _commits(spark, state)
    if commits is None:
        return None
    return commits.orderBy(F.col("seq").desc()).limit(1).first()


def normalize_increment(spark: SparkSession, landed: DataFrame, state: str, upto=None, commit: bool = True) -> str:
    """Normalize documents landed after the recorded mark (up to ``upto``) and
    merge them into the current tables, written as a new version.

    The mark moves only after the new version is written, so a run stopped
    before its commit is simply processed again; a key present in both the
    current tables and the increment takes the increment's row, so repeating a
    batch never duplicates a key.  Returns the version folder.
    """
    last = last_commit(spark, state)
    if last is None or last["mark_at"] is None:
        batch = landed
    else:
        after = (F.col("landed_at") > F.lit(last["mark_at"])) | (
            (F.col("landed_at") == F.lit(last["mark_at"])) & (F.col("doc_uid") > F.lit(last["mark_uid"]))
        )
        batch = landed.where(after)
    if upto is not None:
        batch = batch.where(F.col("landed_at") <= F.lit(upto))
    seq = 0 if last is None else last["seq"] + 1
    version = f"{state}/versions/{seq}"
    normalize.json_scan_documents(batch).write.mode("overwrite").parquet(f"{version}/scanned")
    scanned = spark.read.parquet(f"{version}/scanned")
    new = normalize.document_tables(spark, f"{version}/scanned")
    merged = {}
    for spec in model.SERVING_TABLES:
        if last is None:
            merged[spec.name] = new[spec.name]
        else:
            old = spark.read.schema(spec.ddl()).parquet(f"{last['version']}/{spec.name}s")
            kept = old.join(new[spec.name].select(spec.key), old[spec.key].eqNullSafe(new[spec.name][spec.key]), "left_anti")
            merged[spec.name] = kept.unionByName(new[spec.name])
    normalize.write_tables(merged, version)
    if commit:
        mark = scanned.agg(F.max(F.struct("landed_at", "doc_uid")).alias("m")).first()["m"]
        if mark is None:
            mark = (last["mark_at"], last["mark_uid"]) if last is not None else (None, None)
        spark.createDataFrame([(seq, mark[0], mark[1], version)], COMMIT).write.option("timestampFormat", MICROSECONDS).json(
            f"{state}/commits/{seq}"
        )
    return version


def incremental_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Two landing-time batches normalized one after the other, the second one
    interrupted before its commit and run again; the final tables' keys."""
    state = workspace.new_folder(spark, "incremental")
    landed = read_landed(spark, root)
    median = landed.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5, 10000)).first()[0]
    split = spark.range(1).select(F.timestamp_micros(F.lit(median)).alias("t")).first()["t"]
    normalize_increment(spark, landed, state, upto=split)
    normalize_increment(spark, landed, state, commit=False)
    version = normalize_increment(spark, landed, state)
    tables = normalize.read_tables(spark, {s.name: f"{version}/{s.name}s" for s in model.SERVING_TABLES})
    return normalize.tagged_keys(tables).select("table_name", "row_key")
