"""Directory jobs: from crawled school pages and the saved staff directory
to corrected rows, linked names and the person-group graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.functions.fuzzy import score_names_udf, tokens_udf
from tessera.operators import directory as D
from tessera.operators.frames import current_decisions, global_position, mismatched, pick_row
from tessera.operators.graph import representatives, two_colouring, weighted_projection
from tessera.operators.linkage import fuzzy_matches
from tessera.session import cut_lineage, run_dir, ship_package
from tessera.sources import html as H
from tessera.tables import STAFF_DIRECTORY_COLUMNS, read_table

LISTING_SUFFIX = "/research/areas"
ROSTER_SUFFIX = "/people/committees"


def _staff(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "staff_directory")


def _pages(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "crawled_pages")


# --- extraction from pages --------------------------------------------------

def _areas(pages: DataFrame) -> DataFrame:
    return H.extract_listing(H.fetched(pages, LISTING_SUFFIX))


def _area_people(pages: DataFrame, areas: DataFrame) -> DataFrame:
    targets = H.fetched(pages).join(
        areas.select(F.col("research_area_url").alias("url")).distinct(), "url", "left_semi")
    people = H.extract_people(targets)
    return areas.join(people, areas["research_area_url"] == people["page_url"]).select(
        areas["page_id"].alias("listing_page_id"), areas["position"].alias("listing_position"),
        people["page_id"], people["position"], "name", "description", "url",
        "research_area", F.col("research_area_url").alias("research_url"),
        "research_description")


def _sections(pages: DataFrame) -> DataFrame:
    return H.extract_sections(H.fetched(pages, ROSTER_SUFFIX))


def html_extract_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research-area records from the fetched listing pages."""
    return _areas(_pages(spark, data_dir))


def html_extract_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """People of each research area's page, carrying the area's fields."""
    pages = _pages(spark, data_dir)
    return _area_people(pages, _areas(pages))


def html_extract_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled paragraphs of the committee roster pages."""
    return _sections(_pages(spark, data_dir))


def explode_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per committee member of the roster pages."""
    return D.roster_members(_sections(_pages(spark, data_dir)))


def absolute_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hyperlink of the fetched pages with its site-absolute form."""
    return H.extract_links(H.fetched(_pages(spark, data_dir)))


# --- the saved directory ----------------------------------------------------

def strip_role_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committee member names without chair and ex-officio markers."""
    return _staff(spark, data_dir).select(
        "row_id", T.strip_role_markers("committee_member").alias("cleaned"))


def filter_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose name and committee member differ."""
    return mismatched(_staff(spark, data_dir), "name", "committee_member").select(
        "row_id", "name", "committee_member")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The committee roster view of the directory."""
    return (_staff(spark, data_dir).where(F.col("committee_member").isNotNull())
            .select("row_id", "committee_title", "committee_member",
                    F.col("committee_member").alias("name")))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` directory rows, every cell as text."""
    staff = _staff(spark, data_dir)
    return staff.orderBy(F.col("row_id").asc_nulls_last()).limit(n).select(
        *[F.col(c).cast("string").alias(c) for c in STAFF_DIRECTORY_COLUMNS])


def unpivot_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's research area and committee as two (variable, value) rows."""
    staff = _staff(spark, data_dir)
    ids = ["row_id", "name", "description", "url", "research_url", "research_description",
           "committee_member"]
    return staff.unpivot(ids, D.GROUP_COLUMNS, "variable", "value").select(
        "row_id", "variable", "value", *ids[1:])


def person_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One person node per distinct name."""
    return D.person_nodes(_staff(spark, data_dir))


def group_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One group node per distinct research area or committee."""
    return D.group_nodes(_staff(spark, data_dir))


def affiliation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct person-group links."""
    return D.affiliation_links(_staff(spark, data_dir))


def weighted_projection_of_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People connected by the number of groups they share."""
    links = D.affiliation_links(_staff(spark, data_dir))
    return weighted_projection(links, "target", "source")


def projection_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: how many people share a group with them (``degree``) and
    the total weight of those links (``strength``), isolated people included
    with zeros.

    People with exactly the same groups have the same links, so one of them
    stands for all in the projection, and each link counts as often as there
    are people at its other end.
    """
    staff = _staff(spark, data_dir)
    links = D.affiliation_links(staff)
    alike = cut_lineage(representatives(links, "target", "source"))
    sizes = cut_lineage(alike.groupBy(F.col("representative").alias("other")).agg(F.count(F.lit(1)).alias("people")))
    kept = cut_lineage(links.where("target is not null").join(sizes, F.col("source") == F.col("other"), "left_semi"))
    edges = weighted_projection(kept, "target", "source")
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("source").alias("representative"), F.col("target").alias("other")),
        F.struct(F.col("target").alias("representative"), F.col("source").alias("other")))).alias("end"), "weight")
    own = kept.groupBy(F.col("source").alias("other")).agg(F.count(F.lit(1)).alias("weight")).join(sizes, "other").select(
        F.col("other").alias("representative"), (F.col("people") - 1).alias("people"), "weight")
    sums = (ends.select("end.*", "weight").join(sizes, "other").select("representative", "people", "weight").unionByName(own)
            .groupBy("representative").agg(F.sum("people").alias("degree"), F.sum(F.col("people") * F.col("weight")).alias("strength")))
    people = staff.where(F.col("name").isNotNull()).select(F.col("name").alias("id")).distinct()
    return (people.join(alike.join(sums, "representative").withColumnRenamed("source", "id"), "id", "left")
            .select("id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"),
                    F.coalesce("strength", F.lit(0)).cast("long").alias("strength")))


def assemble_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person and group nodes merged into one node table."""
    staff = _staff(spark, data_dir)
    return D.assemble_graph(D.person_nodes(staff), D.group_nodes(staff))


def bipartite_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-colouring of each connected component of the person-group graph."""
    links = D.affiliation_links(_staff(spark, data_dir))
    return two_colouring(links, "source", "target")


# --- name linkage -----------------------------------------------------------

def token_set_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-set similarity of each row's name and committee member."""
    ship_package(spark)
    staff = _staff(spark, data_dir).where(
        F.col("name").isNotNull() & F.col("committee_member").isNotNull())
    return staff.select("row_id", score_names_udf("name", "committee_member").alias("score"))


def fuzzy_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory names linked to committee member names scoring above 90."""
    staff = _staff(spark, data_dir)
    return fuzzy_matches(staff, "name", staff, "committee_member", 90)


def link_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy matches attached to roster rows."""
    staff = _staff(spark, data_dir)
    roster = staff.where(F.col("committee_member").isNotNull()).select(
        "committee_member", "committee_title")
    return D.link_roster(fuzzy_matches(staff, "name", staff, "committee_member", 90), roster)


def directory_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """People joined to linked committee rows by name, one-sided rows kept."""
    staff = _staff(spark, data_dir)
    people = staff.where(F.col("url").isNotNull()).select(
        "name", "description", "url", "research_area", "research_url",
        "research_description").distinct()
    linked = staff.where(F.col("committee_member").isNotNull()).select(
        "name", "committee_member", "committee_title").distinct()
    return D.join_people(people, linked).select(
        "name", "description", "url", "research_area", "research_url",
        "research_description", "committee_member", "committee_title")


# --- corrections ------------------------------------------------------------

def _decisions(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "directory_decisions")


def apply_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected names on mismatched rows with a decision."""
    return D.correct_directory(_staff(spark, data_dir), _decisions(spark, data_dir),
                               areas=False).select("row_id", "name", "committee_member",
                                                   "corrected")


def append_research_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research areas with the reviewer's additions appended."""
    return D.correct_directory(_staff(spark, data_dir), _decisions(spark, data_dir),
                               names=False).select("row_id", "research_area")


def directory_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose name and committee member still disagree, numbered for the reviewer.

    Decided rows leave the queue, so a rerun after new decisions goes on where
    the review stopped.  The queue is written as a table.
    """
    decided = _decisions(spark, data_dir)
    settled = current_decisions(decided, ["row_id"]).where(
        F.col("corrected_name").isNotNull()).select("row_id")
    rows = D.correct_directory(_staff(spark, data_dir), decided, names=False)
    queue = global_position(mismatched(rows, "name", "committee_member").join(settled, "row_id", "left_anti"), "row_id")
    path = run_dir(spark, "directory_review_queue")
    queue.withColumn("remaining", F.col("total") - F.col("position")).select(
        "row_id", "position", "total", "remaining", "name", "committee_member", "url", "research_area",
        "research_url").write.parquet(path)
    return spark.read.parquet(path)


def directory_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected directory, written as a new snapshot."""
    fixed = D.correct_directory(_staff(spark, data_dir), _decisions(spark, data_dir))
    path = run_dir(spark, "directory_correction")
    fixed.select(*STAFF_DIRECTORY_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def corrected_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person-group links that the reviewers' corrections kept, added or removed.

    Areas that a reviewer added, separated by commas, are groups of their own.
    The corrected graph's node and edge tables are written.
    """
    staff, decided = _staff(spark, data_dir), _decisions(spark, data_dir)
    rows = D.correct_directory(staff, decided, areas=False).select(*staff.columns)
    added = (current_decisions(decided, ["row_id"]).select("row_id", F.explode(F.split("additional_areas", ",", -1)).alias("area"))
             .select("row_id", T.py_strip("area").alias("area")).where("area <> ''"))
    more = rows.join(added, "row_id").withColumns({
        "research_area": F.col("area"), "research_url": F.lit(None).cast("string"),
        "research_description": F.lit(None).cast("string"), "committee_title": F.lit(None).cast("string")}).drop("area")
    corrected = cut_lineage(rows.unionByName(more))
    path = run_dir(spark, "corrected_graph")
    D.assemble_graph(D.person_nodes(corrected), D.group_nodes(corrected)).write.parquet(f"{path}/nodes")
    D.affiliation_links(corrected).write.parquet(f"{path}/edges")
    before = D.affiliation_links(staff).withColumn("before", F.lit(True))
    after = spark.read.parquet(f"{path}/edges").withColumn("after", F.lit(True))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("kept")
    return before.join(after, ["source", "target"], "full").select(
        F.col("source").alias("person"), F.col("target").alias("group"), change.alias("change"))


def committee_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spelling of a committee member with the one staff profile behind it.

    The profile has the name most like the member's, scoring above 90.  Where
    several profiles tie, or none is near, ``url`` is null and the member goes
    into the review table that is written.
    """
    staff = _staff(spark, data_dir)
    profiles = staff.where("url is not null").select("name", "url").distinct()
    # A text without letters or digits is like nothing, not even itself.
    matches = fuzzy_matches(profiles, "name", staff, "committee_member", 90).where(F.size(tokens_udf("committee_member")) > 0)
    best = (matches.join(profiles, "name").groupBy("committee_member", "url").agg(F.max("score").alias("score"))
            .groupBy("committee_member", "score").agg(F.count(F.lit(1)).alias("candidates"), F.min("url").alias("url"))
            .groupBy("committee_member").agg(F.max(F.struct("score", "candidates", "url")).alias("best")))
    members = staff.where("committee_member is not null").select("committee_member").distinct()
    path = run_dir(spark, "committee_profiles")
    members.join(best, "committee_member", "left").select(
        "committee_member", F.when(F.col("best.candidates") == 1, F.col("best.url")).alias("url"),
        F.col("best.score").cast("long").alias("score"),
        F.coalesce("best.candidates", F.lit(0)).cast("long").alias("candidates")).write.parquet(f"{path}/members")
    settled = spark.read.parquet(f"{path}/members")
    settled.where("candidates <> 1").write.parquet(f"{path}/review")
    return settled


# --- the whole job ----------------------------------------------------------

def latest_fetches(pages: DataFrame) -> DataFrame:
    """The newest successful fetch of each URL; of fetches at the same time the highest ``page_id``."""
    return pick_row(pages.where("http_status = 200"), "url", F.struct("fetched_at", "page_id")).select(*pages.columns)


def latest_fetch_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas, people and committee members of the newest successful fetch of each page."""
    pages = cut_lineage(latest_fetches(_pages(spark, data_dir)))
    areas = cut_lineage(_areas(pages))
    found = [("area", areas.withColumnRenamed("research_area_url", "research_url")), ("person", _area_people(pages, areas)),
             ("member", D.roster_members(_sections(pages)))]
    columns = ["page_id", "position", "name", "description", "url", "research_area", "research_url",
               "research_description", "committee_title", "committee_member"]
    types = {"page_id": "long", "position": "long"}
    rows = [df.select(F.lit(record).alias("record"), *[
        (F.col(c) if c in df.columns else F.lit(None)).cast(types.get(c, "string")).alias(c) for c in columns])
        for record, df in found]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def scraped_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """People, research areas and committees joined from the newest fetch of each page, saved as a table.

    Every record of a page counts, repeated ones too; older and failed fetches do not.
    """
    pages = cut_lineage(latest_fetches(_pages(spark, data_dir)))
    people = cut_lineage(_area_people(pages, _areas(pages)).select(
        "name", "description", "url", "research_area", "research_url", "research_description"))
    roster = cut_lineage(D.roster_members(_sections(pages)).select("committee_title", "committee_member"))
    path = run_dir(spark, "scraped_directory")
    D.join_people(people, D.match_roster(people, roster)).select(
        "name", "description", "url", "research_area", "research_url", "research_description", "committee_member",
        F.col("score").cast("long").alias("score"), "committee_title").write.parquet(path)
    return spark.read.parquet(path)


def published_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each group weighs in the person projection, missing affiliations being a group of their own.

    That group is called 'nan', as in the graph published first.  Its node and
    edge tables are written.  A group of n people adds n * (n - 1) / 2 to the
    projection's total weight, so no pair is built.
    """
    staff = _staff(spark, data_dir)
    staff = staff.withColumns({c: F.coalesce(c, F.lit("nan")) for c in D.GROUP_COLUMNS})
    path = run_dir(spark, "published_graph")
    D.assemble_graph(D.person_nodes(staff), D.group_nodes(staff)).write.parquet(f"{path}/nodes")
    D.affiliation_links(staff).write.parquet(f"{path}/edges")
    sizes = spark.read.parquet(f"{path}/edges").groupBy(F.col("target").alias("group")).agg(F.count(F.lit(1)).alias("members"))
    weighed = sizes.withColumn("pair_weight", F.expr("members * (members - 1) div 2"))
    total = weighed.agg(F.sum("pair_weight")).first()[0] or None
    return weighed.withColumn("share", F.col("pair_weight") / F.lit(total).cast("double"))


def _build_directory(pages: DataFrame, threshold: int = 90) -> DataFrame:
    """The staff directory from crawled pages: people of each research area,
    committee rosters linked to them by fuzzy name matching, and one row per
    person, area and committee."""
    areas = _areas(pages)
    people = _area_people(pages, areas).select(
        "name", "description", "url", "research_area", "research_url",
        "research_description").distinct()
    roster = D.roster_members(_sections(pages)).select("committee_title", "committee_member")
    linked = D.match_roster(people, roster, threshold)
    return D.join_people(people, linked)


def directory_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person and group nodes, person-group edges and the weighted person
    projection, built from the crawled pages.

    Committee groups do not inherit research-area fields, and links to a
    missing group are left out.  The node, edge and projection tables are
    written under the work folder; the returned table holds all three in
    long form (``element`` = 'node', 'edge' or 'projection').
    """
    directory = _build_directory(_pages(spark, data_dir)).withColumn(
        "row_id", F.monotonically_increasing_id())
    path = run_dir(spark, "directory_network")
    directory.write.mode("overwrite").parquet(f"{path}/directory")
    directory = spark.read.parquet(f"{path}/directory")
    groups = D.group_nodes(directory.withColumns({
        "research_description": F.when(F.col("research_area").isNotNull(),
                                       F.col("research_description")),
        "research_url": F.when(F.col("research_area").isNotNull(), F.col("research_url"))}))
    groups = groups.withColumns({
        "research_description": F.when(F.col("variable") == "research_area",
                                       F.col("research_description")),
        "research_url": F.when(F.col("variable") == "research_area", F.col("research_url"))})
    nodes = D.assemble_graph(D.person_nodes(directory), groups)
    edges = D.affiliation_links(directory)
    projection = weighted_projection(edges, "target", "source")
    nodes.write.mode("overwrite").parquet(f"{path}/nodes")
    edges.write.mode("overwrite").parquet(f"{path}/edges")
    projection.write.mode("overwrite").parquet(f"{path}/projection")
    n = spark.read.parquet(f"{path}/nodes")
    e = spark.read.parquet(f"{path}/edges")
    p = spark.read.parquet(f"{path}/projection")
    return (n.select(F.lit("node").alias("element"), "id", F.lit(None).cast("string").alias("source"),
                     F.lit(None).cast("string").alias("target"), "bipartite",
                     F.lit(None).cast("long").alias("weight"))
            .unionByName(e.select(F.lit("edge").alias("element"), F.lit(None).cast("string").alias("id"),
                                  "source", "target", F.lit(None).cast("long").alias("bipartite"),
                                  F.lit(None).cast("long").alias("weight")))
            .unionByName(p.select(F.lit("projection").alias("element"),
                                  F.lit(None).cast("string").alias("id"), "source", "target",
                                  F.lit(None).cast("long").alias("bipartite"), "weight")))
